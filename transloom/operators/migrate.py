"""Migration planning over Python node rows: type, library and package mapping,
idiom advice, generated test inputs and target-language signatures.

Inputs are the node rows of files that parsed (``nodes.tree_nodes``) and the
resolved lookups (``lookups.effective_mappings``). Lookups are small and are
broadcast after a size check; the corpus side is aggregated to distinct keys
(annotations, modules) before it meets them wherever the result allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transloom.functions.text import camel_case, pascal_case, snake_case
from transloom.operators.lookups import bounded, lookup_value, pair_targets

KEY = ["repo", "path"]
TARGETS = ["rust", "go"]
# Type used when an annotation is missing, per target language.
DEFAULT_TYPE = {"rust": "()", "go": "interface{}", "java": "Object", "python": "Any"}
# Maximum generated cases per function, and sample values taken per type.
MAX_CASES = 5
SAMPLES_PER_TYPE = 3
UNKNOWN_SAMPLE = '"test_value"'


def _targets() -> Column:
    return F.explode(F.array(*[F.lit(t) for t in TARGETS]))


def default_type(target: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in DEFAULT_TYPE.items() for x in kv])
    return F.coalesce(F.try_element_at(m, target), F.lit("unknown"))


def functions_of(tree: DataFrame) -> DataFrame:
    """Every function with its source-order index, return annotation, enclosing class and parameters."""
    return tree.filter(F.col("kind") == "function").select(
        *KEY, "node_id", "fn_index", F.col("name").alias("function_name"), F.col("type_name").alias("returns"),
        F.when(F.col("parent_kind") == "class", F.col("parent_name")).alias("class_name"), "params")


def annotation_uses(tree: DataFrame) -> DataFrame:
    """Every parameter and return annotation occurrence (null when absent), in one scan."""
    return tree.filter(F.col("kind").isin("parameter", "function")).select(F.col("type_name").alias("annotation"))


def type_targets(effective: DataFrame) -> DataFrame:
    """Python type mappings ``(target_lang, annotation, target_type)`` for the two targets."""
    return (pair_targets(effective, "type", "python").filter(F.col("target_lang").isin(*TARGETS))
            .select("target_lang", F.col("source_name").alias("annotation"),
                    F.col("target_name").alias("mapped")))


def type_maps(effective: DataFrame) -> DataFrame:
    """One row per target: ``target_lang, tmap`` (annotation to target type) for lookups in arrays."""
    t = type_targets(effective).groupBy("target_lang").agg(
        F.map_from_entries(F.collect_list(F.struct("annotation", "mapped"))).alias("tmap"))
    return bounded(t, proof=[effective])


def map_type(tmap: Column, annotation: Column, target: Column) -> Column:
    """The mapped type of ``annotation``: mapping, else the name itself, else the target default."""
    return F.when(annotation.isNull(), default_type(target)).otherwise(
        F.coalesce(F.try_element_at(tmap, annotation), annotation))


def resolve_types(annotations: DataFrame, effective: DataFrame) -> DataFrame:
    """Adds ``target_type`` and ``is_mapped`` to rows with ``target_lang, annotation``.

    Unknown names pass through; a missing annotation takes the target's default.
    """
    m = bounded(type_targets(effective), proof=[effective])
    j = annotations.join(m, ["target_lang", "annotation"], "left")
    target = F.when(F.col("annotation").isNull(), default_type(F.col("target_lang"))).otherwise(
        F.coalesce(F.col("mapped"), F.col("annotation")))
    return j.withColumn("target_type", target).withColumn("is_mapped", F.col("mapped").isNotNull()).drop("mapped")


def map_types(tree: DataFrame, effective: DataFrame) -> DataFrame:
    """One row per target and distinct annotation: target type, whether mapped, and uses.

    Occurrences are counted first, so only distinct annotations meet the lookup.
    """
    counts = annotation_uses(tree).groupBy("annotation").agg(F.count(F.lit(1)).alias("uses"))
    per_target = counts.select(_targets().alias("target_lang"), "annotation", "uses")
    return resolve_types(per_target, effective).select(
        "target_lang", "annotation", "target_type", "is_mapped", "uses")


def unmapped_types_topk(mapped: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used unmapped annotations per target (ties by annotation, byte order)."""
    u = mapped.filter(~F.col("is_mapped") & F.col("annotation").isNotNull())
    w = Window.partitionBy("target_lang").orderBy(F.col("uses").desc(), F.col("annotation").cast("binary"))
    return (u.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("target_lang", "annotation", "uses", "rank"))


def import_candidates(tree: DataFrame) -> DataFrame:
    """Absolute imports: ``repo, path, first, second`` candidate module names.

    ``import a.b`` gives ``a.b`` (no second); ``from m import x`` gives ``m.x``
    then ``m``. Relative imports are skipped.
    """
    imps = tree.filter((F.col("kind") == "import") & (F.coalesce(F.col("level"), F.lit(0)) == 0))
    rows = imps.select(*KEY, "name", F.explode("import_names").alias("imported"))
    return rows.select(
        *KEY,
        F.when(F.col("name").isNull(), F.col("imported"))
        .otherwise(F.concat(F.col("name"), F.lit("."), F.col("imported"))).alias("first"),
        F.col("name").alias("second"))


def map_stdlib(tree: DataFrame, effective: DataFrame) -> DataFrame:
    """Each imported module per file and target: the mapped counterpart or the module itself."""
    cands = import_candidates(tree).select(*KEY, _targets().alias("target_lang"), "first", "second").distinct()
    m = bounded(pair_targets(effective, "stdlib", "python"), proof=[effective])
    m1 = m.select("target_lang", F.col("source_name").alias("first"), F.col("target_name").alias("t1"))
    m2 = m.select("target_lang", F.col("source_name").alias("second"), F.col("target_name").alias("t2"))
    j = cands.join(m1, ["target_lang", "first"], "left").join(m2, ["target_lang", "second"], "left")
    use_first = F.col("t1").isNotNull() | F.col("second").isNull()
    module = F.when(use_first, F.col("first")).otherwise(F.col("second"))
    target = F.when(use_first, F.col("t1")).otherwise(F.col("t2"))
    out = j.select(*KEY, "target_lang", module.alias("module"),
                   F.coalesce(target, module).alias("target_module"), target.isNotNull().alias("is_mapped"))
    return out.distinct()


def map_dependencies(packages: DataFrame, effective: DataFrame) -> DataFrame:
    """Each declared Python or Java package per repo and target: counterpart or itself."""
    p = (packages.filter(F.col("source_lang").isin("python", "java"))
         .select("repo", "source_lang", "package", _targets().alias("target_lang")).distinct())
    m = bounded(effective.filter(F.col("kind") == "package").select(
        "source_lang", "target_lang", F.col("source_name").alias("package"), F.col("target_name").alias("t")),
        proof=[effective])
    j = p.join(m, ["source_lang", "target_lang", "package"], "left")
    return j.select("repo", "source_lang", "package", "target_lang",
                    F.coalesce("t", "package").alias("target_package"), F.col("t").isNotNull().alias("is_mapped"))


def match_idioms(tree: DataFrame, java: DataFrame, idioms: DataFrame) -> DataFrame:
    """Rules applying to each file, with the number of statements they concern.

    Python counts classes, for loops and try statements of the node tree; Java
    counts the classes found by the pattern extractor. Counting per file and
    kind first means the rule join sees one row per (file, kind).
    """
    py = (tree.filter(F.col("kind").isin("class", "for", "try_catch"))
          .groupBy(*KEY, "kind").agg(F.count(F.lit(1)).alias("n")).withColumn("language", F.lit("python")))
    jv = (java.filter(F.col("kind") == "class").groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
          .withColumn("kind", F.lit("class")).withColumn("language", F.lit("java")))
    counted = py.unionByName(jv)
    rules = bounded(idioms.filter(F.col("node_kind").isNotNull()).select(
        F.col("source_lang").alias("language"), F.col("node_kind").alias("kind"), "target_lang", "rule"),
        proof=[idioms])
    j = counted.join(rules, ["language", "kind"], "inner")
    return j.groupBy(*KEY, "target_lang", "rule").agg(F.sum("n").alias("n_nodes"))


def generate_test_cases(tree: DataFrame, samples: DataFrame) -> DataFrame:
    """The first five combinations of sample inputs for every function.

    Each parameter's options are the first samples of its type. The cases are
    the product of the options with the last parameter varying fastest; case
    ``i`` picks option ``(i // stride) % size`` for each parameter, where the
    stride is the product of the later sizes (capped at five, so long
    parameter lists never overflow). Only the kept cases are built, from the
    function rows alone: parameters travel on them, and the sample table is
    one map attached as a scalar subquery.
    """
    smap = lookup_value(samples.agg(F.map_from_entries(F.collect_list(F.struct(
        "type_name", F.slice("sample_values", 1, SAMPLES_PER_TYPE)))).alias("smap")), "smap", [samples])
    fns = functions_of(tree).withColumn("smap", smap)
    ps = F.filter(F.col("params"), lambda p: ~p["name"].isin("self", "cls"))
    options = F.transform(ps, lambda p: F.coalesce(
        F.try_element_at(F.col("smap"), F.coalesce(p["type_name"], F.lit("str"))), F.array(F.lit(UNKNOWN_SAMPLE))))
    cap = F.lit(MAX_CASES)

    def capped_product(arr: Column) -> Column:
        return F.aggregate(arr, F.lit(1), lambda acc, n: F.least(acc * n, cap))

    f = fns.select(*KEY, "fn_index", "function_name", options.alias("opts"))
    f = f.withColumn("sizes", F.transform("opts", lambda o: F.size(o)))
    f = f.withColumn("n_cases", capped_product(F.col("sizes")))
    no_args = f.filter(F.size("opts") == 0).select(
        *KEY, F.col("fn_index").alias("ordinal"), "function_name", F.lit(0).alias("case_no"),
        F.concat(F.lit("test_"), F.col("function_name"), F.lit("_no_args")).alias("name"),
        F.lit("[]").alias("inputs_json"))
    with_args = f.filter(F.size("opts") > 0).select(
        *KEY, "fn_index", "function_name", "opts", "sizes",
        F.explode(F.when(F.col("n_cases") > 0, F.sequence(F.lit(0), F.col("n_cases") - 1))
                  .otherwise(F.array().cast("array<int>"))).alias("case_no"))
    n = F.size("sizes")

    def pick(o: Column, j: Column) -> Column:
        stride = capped_product(F.slice(F.col("sizes"), j + 2, F.greatest(n - j - 1, F.lit(0))))
        digit = (F.col("case_no") / stride).cast("int") % F.size(o)
        return F.element_at(o, digit + 1)

    cases = with_args.select(
        *KEY, F.col("fn_index").alias("ordinal"), "function_name", "case_no",
        F.concat(F.lit("test_"), F.col("function_name"), F.lit("_case_"), F.col("case_no").cast("string")).alias("name"),
        F.concat(F.lit("["), F.array_join(F.transform("opts", pick), ", "), F.lit("]")).alias("inputs_json"))
    return cases.unionByName(no_args)


def function_signatures(tree: DataFrame, effective: DataFrame) -> DataFrame:
    """One Rust and one Go signature per function, with mapped types and re-cased names.

    Function rows carry their parameters, and the type lookup is one broadcast
    map per target, so this is a projection of the function rows: no join with
    parameter rows and no shuffle.
    """
    fns = functions_of(tree).select("*", _targets().alias("target_lang"))
    j = fns.join(type_maps(effective), "target_lang", "left")
    tl = F.col("target_lang")
    ps = F.coalesce(F.col("params"), F.array().cast("array<struct<name:string,type_name:string>>"))
    ret = map_type(F.col("tmap"), F.col("returns"), tl)
    rust_params = F.array_join(F.transform(ps, lambda p: F.when(
        p["name"] == "self", F.lit("&self")).otherwise(
        F.concat(snake_case(p["name"]), F.lit(": "), map_type(F.col("tmap"), p["type_name"], tl)))), ", ")
    rust = F.concat(F.lit("pub fn "), snake_case(F.col("function_name")), F.lit("("), rust_params, F.lit(")"),
                    F.when(ret == "()", F.lit("")).otherwise(F.concat(F.lit(" -> "), ret)))
    go_params = F.array_join(F.transform(F.filter(ps, lambda p: p["name"] != "self"), lambda p: F.concat(
        camel_case(p["name"]), F.lit(" "), map_type(F.col("tmap"), p["type_name"], tl))), ", ")
    recv = F.when(F.col("class_name").isNotNull(), F.concat(F.lit("(r *"), F.col("class_name"), F.lit(") "))) \
        .otherwise(F.lit(""))
    go = F.concat(F.lit("func "), recv, pascal_case(F.col("function_name")), F.lit("("), go_params, F.lit(")"),
                  F.when(ret == "", F.lit("")).otherwise(F.concat(F.lit(" "), ret)))
    sig = F.when(tl == "rust", rust).otherwise(go)
    return j.select(*KEY, F.col("fn_index").alias("ordinal"), "target_lang", "function_name", sig.alias("signature"))


def mapped_functions(tree: DataFrame, effective: DataFrame) -> DataFrame:
    """Per file and target, its functions and those whose annotations all have a mapping: ``repo, path, target_lang, functions, mapped_functions``."""
    fns = functions_of(tree).select(*KEY, "returns", "params", _targets().alias("target_lang")).join(type_maps(effective), "target_lang", "left")
    unmapped = lambda annotation: annotation.isNotNull() & F.try_element_at(F.col("tmap"), annotation).isNull()
    spoilt = unmapped(F.col("returns")) | F.coalesce(F.exists("params", lambda p: unmapped(p["type_name"])), F.lit(False))
    return fns.groupBy(*KEY, "target_lang").agg(F.count(F.lit(1)).alias("functions"), F.count_if(~spoilt).alias("mapped_functions"))


def import_usage(stdlib: DataFrame) -> DataFrame:
    """Per top-level module: importing files and repos, and whether each target maps it.

    Distinct files are counted from distinct ``(top, repo, path)`` keys, so no
    per-module set of files is ever held in one task.
    """
    s = stdlib.withColumn("top", F.substring_index("module", ".", 1))
    flags = s.groupBy("top").agg(
        F.bool_or((F.col("target_lang") == "rust") & F.col("is_mapped")).alias("rust_mapped"),
        F.bool_or((F.col("target_lang") == "go") & F.col("is_mapped")).alias("go_mapped"))
    per_file = s.select("top", *KEY).distinct()
    files = per_file.groupBy("top").agg(F.count(F.lit(1)).alias("files"))
    repos = per_file.select("top", "repo").distinct().groupBy("top").agg(F.count(F.lit(1)).alias("repos"))
    return files.join(repos, "top").join(flags, "top").select(
        "top", "files", "repos", F.coalesce("rust_mapped", F.lit(False)).alias("rust_mapped"),
        F.coalesce("go_mapped", F.lit(False)).alias("go_mapped"))


def migration_readiness(status: DataFrame, stdlib: DataFrame, deps: DataFrame) -> DataFrame:
    """Per repository with Python files and target: parse and mapping coverage counts."""
    py = status.filter(F.col("language") == "python").groupBy("repo").agg(
        F.count(F.lit(1)).alias("python_files"),
        F.count_if(F.col("status") == "parse_error").alias("parse_errors"))
    repos = py.select("repo", "python_files", "parse_errors", _targets().alias("target_lang"))
    mods = (stdlib.select("repo", "target_lang", "module", "is_mapped").distinct()
            .groupBy("repo", "target_lang", "module").agg(F.bool_or("is_mapped").alias("m"))
            .groupBy("repo", "target_lang").agg(F.count(F.lit(1)).alias("modules"),
                                                F.count_if("m").alias("modules_mapped")))
    pk = (deps.filter(F.col("source_lang") == "python")
          .groupBy("repo", "target_lang", "package").agg(F.bool_or("is_mapped").alias("m"))
          .groupBy("repo", "target_lang").agg(F.count(F.lit(1)).alias("packages"),
                                              F.count_if("m").alias("packages_mapped")))
    out = repos.join(mods, ["repo", "target_lang"], "left").join(pk, ["repo", "target_lang"], "left")
    zero = F.lit(0).cast("long")
    return out.select("repo", "target_lang", "python_files", "parse_errors",
                      *[F.coalesce(c, zero).alias(c) for c in ["modules", "modules_mapped", "packages", "packages_mapped"]])
