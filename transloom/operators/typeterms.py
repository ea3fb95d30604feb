"""Python type annotations as Rust and Go types, at any depth, as column expressions.

An annotation is read token by token onto a stack of terms. Each term holds its own text
and the target type found for it. A closing bracket takes its arguments off the stack
and puts one finished term in their place, so terms are mapped from the inside out and
no recursion is needed. A term whose whole text has a mapping takes that, whatever its form.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transloom.operators.migrate import TARGETS, annotation_uses, default_type, type_maps

# A name with its opening bracket, a quoted name, any other name, number or ellipsis, or a single sign.
_TOKEN = r"""[\w.]*\[|'[^']*'|"[^"]*"|[^\[\],|'"]+|."""
_TERMS = "array<struct<src:string,out:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _term(src: Column, out: Column | None) -> Column:
    return F.struct(src.alias("src"), (F.lit(None) if out is None else out).cast("string").alias("out"))


class _Target:
    """Types of one row's target language."""

    def __init__(self, tmap: Column, target: Column):
        self.tmap, self.rust = tmap, target == "rust"

    def known(self, name: Column) -> Column:
        return F.try_element_at(self.tmap, name)

    def written(self, rust: list, go: list) -> Column:
        text = lambda parts: F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])
        return F.when(self.rust, text(rust)).otherwise(text(go))

    def nullable(self, out: Column) -> Column:
        return self.written(["Option<", out, ">"], ["*", out])

    def union(self, a: Column, b: Column) -> Column:
        src = F.concat(a["src"], F.lit("|"), b["src"])
        return _term(src, F.coalesce(self.known(src), F.when(a["src"] == "None", self.nullable(b["out"])).when(b["src"] == "None", self.nullable(a["out"]))
                                     .otherwise(F.concat(a["out"], F.lit(" | "), b["out"]))))

    def generic(self, head: Column, args: Column) -> Column:
        """The term of a name with arguments."""
        src = F.concat(head, F.array_join(F.transform(args, lambda a: a["src"]), ","), F.lit("]"))
        name = F.regexp_replace(head, r"^typing\.|\[$", "")
        one, two = F.try_element_at(args, F.lit(1)), F.try_element_at(args, F.lit(2))
        outs = F.transform(args, lambda a: a["out"])
        each = F.array_join(outs, ", ")
        fields = F.array_join(F.transform(outs, lambda out, i: F.concat(F.lit("F"), i.cast("string"), F.lit(" "), out)), "; ")
        is_a = lambda n, *names: name.isin(*names) & (F.size(args) == n)
        own = F.coalesce(self.known(name), name)
        return _term(src, F.coalesce(
            self.known(src),
            F.when(is_a(1, "Optional"), self.nullable(one["out"])).when(is_a(2, "Union") & (one["src"] == "None"), self.nullable(two["out"]))
            .when(is_a(2, "Union") & (two["src"] == "None"), self.nullable(one["out"]))
            .when(is_a(1, "List", "list"), self.written(["Vec<", one["out"], ">"], ["[]", one["out"]]))
            .when(is_a(2, "Dict", "dict"), self.written(["HashMap<", one["out"], ", ", two["out"], ">"], ["map[", one["out"], "]", two["out"]]))
            .when(is_a(1, "Set", "set", "FrozenSet", "frozenset"), self.written(["HashSet<", one["out"], ">"], ["map[", one["out"], "]bool"]))
            .when(name.isin("Tuple", "tuple", ""), self.written(["(", each, ")"], ["struct{ ", fields, " }"]))
            .otherwise(self.written([own, "<", each, ">"], [own, "[", each, "]"]))))

    def placed(self, stack: Column, term: Column) -> Column:
        """The stack with a finished term on it, joined to the one before a ``|``."""
        n = F.size(stack)
        before = F.try_element_at(stack, F.lit(-2))
        joins = (n > 1) & (F.try_element_at(stack, F.lit(-1))["src"] == "|") & before["out"].isNotNull()
        return _let(term, lambda t: F.when(joins, F.concat(F.slice(stack, 1, F.greatest(n - 2, F.lit(0))), F.array(self.union(before, t))))
                    .otherwise(F.concat(stack, F.array(t))))

    def read(self, stack: Column, token: Column) -> Column:
        """The stack after one more token."""
        opened = F.array_max(F.transform(stack, lambda t, i: F.when(t["out"].isNull() & t["src"].endswith("["), i + 1)))
        close = _let(opened, lambda at: self.placed(F.slice(stack, 1, at - 1), self.generic(
            F.element_at(stack, at)["src"], F.filter(F.slice(stack, at + 1, F.size(stack)), lambda t: t["out"].isNotNull()))))
        plain = F.regexp_replace(token, r"""^['"]|['"]$""", "")
        return (F.when((token == "]") & opened.isNotNull(), close)
                .when(token.isin(",", "|") | token.endswith("["), F.concat(stack, F.array(_term(token, None))))
                .otherwise(self.placed(stack, _term(token, F.coalesce(self.known(token), self.known(plain), plain)))))


def target_type(tmap: Column, annotation: Column, target: Column) -> Column:
    """The type of ``annotation`` in the target language, never null.

    ``tmap`` maps names to target types. Names that it lacks stay as they are, and a missing annotation takes the
    target's default. ``Optional[X]`` and unions of ``X`` with ``None`` are nullable types; lists, dictionaries, sets and
    tuples take the target's forms, and other parameterised names keep theirs. Text that is no type stays as it is.
    """
    types = _Target(tmap, target)
    whole = F.aggregate(F.regexp_extract_all(annotation, F.lit(_TOKEN), F.lit(0)), F.array().cast(_TERMS), types.read,
                        lambda stack: F.array_join(F.transform(stack, lambda t: F.coalesce(t["out"], t["src"])), ""))
    return (F.when(annotation.isNull(), default_type(target)).when(types.known(annotation).isNotNull(), types.known(annotation))
            .when(~annotation.rlike(r"""[\[|'"]"""), annotation).otherwise(F.coalesce(whole, annotation)))


def map_generic_types(tree: DataFrame, effective: DataFrame) -> DataFrame:
    """Target type of every distinct parameterised or optional annotation, with its uses. Only distinct annotations are mapped."""
    uses = annotation_uses(tree).filter(F.col("annotation").rlike(r"[\[|]")).groupBy("annotation").agg(F.count(F.lit(1)).alias("uses"))
    per_target = uses.select(F.explode(F.array(*[F.lit(t) for t in TARGETS])).alias("target_lang"), "annotation", "uses")
    mapped = per_target.join(type_maps(effective), "target_lang", "left")
    return mapped.select("target_lang", "annotation", target_type(F.col("tmap"), F.col("annotation"), F.col("target_lang")).alias("target_type"), "uses")


def class_fields(tree: DataFrame, effective: DataFrame) -> DataFrame:
    """The annotated fields of every class with their Rust and Go types: a row per class, field and target.

    ``ordinal`` counts a class's fields by their first annotation; of several annotations the last one counts.
    """
    fields = tree.filter(F.col("kind") == "class").select("repo", "path", "line", F.col("name").alias("class_name"), F.posexplode("params").alias("ordinal", "field"))
    per_target = fields.select("*", F.explode(F.array(*[F.lit(t) for t in TARGETS])).alias("target_lang")).join(type_maps(effective), "target_lang", "left")
    annotation = F.col("field.type_name")
    return per_target.select("repo", "path", "line", "class_name", F.col("field.name").alias("field_name"), "ordinal", annotation.alias("annotation"),
                             "target_lang", target_type(F.col("tmap"), annotation, F.col("target_lang")).alias("target_type"))
