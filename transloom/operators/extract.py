"""Pattern-based extraction from source text: imports, symbols, light node rows, manifests.

Everything here is a JVM regular-expression column expression followed by
``posexplode``, so extraction runs inside the scan stage with no Python worker
and no shuffle. Patterns are written in Python's dialect and translated by
``py_regex`` (Unicode ``\\w`` and ``\\s``, '^' after '\\n' only).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transloom.functions.text import camel_case, pascal_case, py_regex, snake_case, strip_ws

KEY = ["repo", "path"]

# Import-line patterns per language; other languages use DEFAULT_IMPORT.
IMPORT_PATTERNS = {
    "python": r"^(?:import|from)\s+\S+",
    "java": r"^import\s+[\w.]+",
    "go": r'^import\s+"[^"]+"',
    "rust": r"^use\s+[\w:]+",
}
DEFAULT_IMPORT = r"^import\s+"

# Exported-symbol patterns per language, applied in this order (group 1 is the name).
SYMBOL_PATTERNS = {
    "python": [r"^class\s+(\w+)", r"^def\s+(\w+)"],
    "java": [r"public\s+class\s+(\w+)"],
    "go": [r"^func\s+(\w+)", r"^type\s+(\w+)"],
    "rust": [r"^pub\s+fn\s+(\w+)", r"^pub\s+struct\s+(\w+)"],
}

# Node patterns of the light extractors: (kind, pattern) in output order.
JAVA_CLASS = r"public\s+class\s+(\w+)"
JAVA_METHOD = r"public\s+\w+\s+(\w+)\s*\("
GO_NODES = [("function", r"^func\s+(\w+)\s*\("), ("class", r"^type\s+(\w+)\s+struct")]
RUST_NODES = [("function", r"pub\s+fn\s+(\w+)"), ("class", r"pub\s+struct\s+(\w+)")]

# Top-level function names a smoke run calls in a Python file (exactly one space).
SMOKE_DEF = r"^def (\w+)"


def _all(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(text, F.lit(py_regex(pattern)), group)


def extract_imports(texts: DataFrame) -> DataFrame:
    """One row per import match: ``repo, path, language, ordinal, import_line``.

    ``texts`` has ``repo, path, language, text``.
    """
    chain = None
    for lang, pat in IMPORT_PATTERNS.items():
        cond = F.col("language") == lang
        chain = F.when(cond, _all(F.col("text"), pat, 0)) if chain is None else chain.when(cond, _all(F.col("text"), pat, 0))
    expr = chain.otherwise(_all(F.col("text"), DEFAULT_IMPORT, 0))
    return texts.select(*KEY, "language", F.posexplode(expr).alias("ordinal", "import_line"))


def extract_symbols(texts: DataFrame) -> DataFrame:
    """One row per exported name: ``repo, path, language, ordinal, symbol``."""
    chain = None
    for lang, pats in SYMBOL_PATTERNS.items():
        arr = F.concat(*[_all(F.col("text"), p, 1) for p in pats]) if len(pats) > 1 else _all(F.col("text"), pats[0], 1)
        cond = F.col("language") == lang
        chain = F.when(cond, arr) if chain is None else chain.when(cond, arr)
    expr = chain.otherwise(F.array().cast("array<string>"))
    return texts.select(*KEY, "language", F.posexplode(expr).alias("ordinal", "symbol"))


def java_nodes(texts: DataFrame) -> DataFrame:
    """Class rows and one (class, method) row per method matched anywhere in the file."""
    t = texts.filter(F.col("language") == "java").select(
        *KEY, _all(F.col("text"), JAVA_CLASS, 1).alias("classes"),
        _all(F.col("text"), JAVA_METHOD, 1).alias("methods"))
    classes = t.select(*KEY, "methods", F.posexplode("classes").alias("class_ordinal", "class_name"))
    class_rows = classes.select(*KEY, F.lit("class").alias("kind"), "class_ordinal",
                                F.lit(None).cast("int").alias("method_ordinal"), F.col("class_name").alias("name"))
    method_rows = classes.select(*KEY, "class_ordinal", F.posexplode("methods").alias("method_ordinal", "name")) \
        .select(*KEY, F.lit("function").alias("kind"), "class_ordinal", "method_ordinal", "name")
    return class_rows.unionByName(method_rows)


def _tagged(kind: str):
    """An element function tagging a matched name with its node kind."""
    return lambda n: F.struct(F.lit(kind).alias("kind"), n.alias("name"))


def _kind_nodes(texts: DataFrame, language: str, rules: list[tuple[str, str]]) -> DataFrame:
    arrays = [F.transform(_all(F.col("text"), pat, 1), _tagged(kind)) for kind, pat in rules]
    t = texts.filter(F.col("language") == language).select(*KEY, F.concat(*arrays).alias("nodes"))
    return t.select(*KEY, F.posexplode("nodes").alias("ordinal", "n")).select(
        *KEY, "ordinal", F.col("n.kind").alias("kind"), F.col("n.name").alias("name"))


def go_nodes(texts: DataFrame) -> DataFrame:
    """Top-level functions (no receivers), then structs as 'class', numbered together."""
    return _kind_nodes(texts, "go", GO_NODES)


def rust_nodes(texts: DataFrame) -> DataFrame:
    """Every 'pub fn', then every 'pub struct' as 'class', numbered together (unanchored)."""
    return _kind_nodes(texts, "rust", RUST_NODES)


def rename_identifiers(symbols: DataFrame) -> DataFrame:
    """Snake, Pascal and camel forms of each distinct symbol."""
    s = symbols.select("symbol").distinct()
    return s.select("symbol", snake_case(F.col("symbol")).alias("snake"),
                    pascal_case(F.col("symbol")).alias("pascal"), camel_case(F.col("symbol")).alias("camel"))


def smoke_test_plan(capped: DataFrame, max_functions: int = 10) -> DataFrame:
    """Smoke cases: first top-level defs of Python files; one whole-file case otherwise.

    ``capped`` has ``repo, path, language, text`` for the files a run tests.
    """
    defs = F.slice(_all(F.col("text"), SMOKE_DEF, 1), 1, max_functions)
    other = F.array(F.lit("<all>"))
    names = F.when(F.col("language") == "python", defs).otherwise(other)
    rows = capped.select(*KEY, "language", F.posexplode(names).alias("case_no", "function_name"))
    return rows.select(*KEY, "case_no", "function_name",
                       F.when(F.col("language") == "python", F.concat(F.lit("test_"), F.col("function_name"), F.lit("_smoke")))
                       .otherwise(F.lit("translation_smoke_test")).alias("name"))


def distinct_symbol_counts(symbols: DataFrame) -> DataFrame:
    """Symbols and distinct names per (repo, language).

    Distinct names are counted exactly by first reducing to distinct
    ``(repo, language, symbol)`` keys (partially aggregated before the shuffle,
    and spread by symbol so no repository lands in one task), then counting per
    group. No per-group set is ever held in memory.
    """
    keys = ["repo", "language"]
    totals = symbols.groupBy(*keys).agg(F.count(F.lit(1)).alias("symbols"))
    distinct = symbols.select(*keys, "symbol").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("distinct_names"))
    return totals.join(distinct, keys, "inner")


# ---------------------------------------------------------------------------------------
# Package manifests.
# ---------------------------------------------------------------------------------------

# Manifest file name to the language of its packages.
MANIFEST_LANGUAGE = {"requirements.txt": "python", "go.mod": "go", "Cargo.toml": "rust",
                     "package.json": "javascript", "pom.xml": "java", "build.gradle": "java"}

_LINE_BREAK = r"\r\n|[\n\r\x{0B}\x{0C}\x{1C}\x{1D}\x{1E}\x{85}\x{2028}\x{2029}]"


def _requirements(text: Column) -> Column:
    lines = F.split(text, _LINE_BREAK)
    names = F.transform(lines, lambda ln: F.lower(F.regexp_extract(
        strip_ws(F.substring_index(ln, "#", 1)), r"^[A-Za-z0-9._\-]+", 0)))
    return F.filter(names, lambda n: n != "")


def _go_mod(text: Column) -> Column:
    text = F.regexp_replace(text, r"//[^\r\n]*", "")  # a comment may hold a ')'
    blocks = F.regexp_extract_all(text, F.lit(r"(?ms)^[ \t]*require[ \t]*\((.*?)\)"), 1)
    block_lines = F.flatten(F.transform(blocks, lambda b: F.split(b, r"\r?\n")))
    firsts = F.transform(block_lines, lambda ln: F.regexp_extract(ln, r"^\s*(\S+)", 1))
    singles = F.regexp_extract_all(text, F.lit(r"(?m)^[ \t]*require[ \t]+([^\s(]\S*)"), 1)
    return F.filter(F.concat(firsts, singles), lambda n: n != "")


def _cargo(text: Column) -> Column:
    section = F.regexp_extract(text, r"(?ms)^[ \t]*\[dependencies\][^\n]*\n(.*?)(?=^[ \t]*\[|\z)", 1)
    return F.regexp_extract_all(section, F.lit(r"""(?m)^[ \t]*["']?([A-Za-z0-9_.\-]+)["']?[ \t]*="""), 1)


def _package_json(text: Column) -> Column:
    parsed = F.from_json(text, "struct<dependencies: map<string,string>>", {"mode": "PERMISSIVE"})
    # from_json also takes single quotes, and text after the object, which isn't valid within a list.
    only = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    strict = only.isNotNull() & F.try_variant_get(only, "$[1]", "variant").isNull()
    return F.coalesce(F.when(strict, F.map_keys(parsed["dependencies"])), F.array().cast("array<string>"))


def _pom(text: Column) -> Column:
    deps = F.regexp_extract_all(text, F.lit(r"(?s)<dependency>(.*?)</dependency>"), 1)
    ids = F.flatten(F.transform(deps, lambda d: F.regexp_extract_all(d, F.lit(r"(?s)<artifactId>\s*(.*?)\s*</artifactId>"), 1)))
    return F.filter(ids, lambda n: n != "")


def _gradle(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"""['"]([^'":\s]+):([^'":\s]+):([^'"\s]+)['"]"""), 2)


def manifest_packages(manifests: DataFrame) -> DataFrame:
    """Declared package names of every manifest: ``repo, path, source_lang, package``.

    ``manifests`` has ``repo, path, manifest, text``. Each format is read with
    column expressions (lines, sections, JSON); a file that does not parse
    yields no packages.
    """
    m, t = F.col("manifest"), F.col("text")
    packages = (F.when(m == "requirements.txt", _requirements(t))
                .when(m == "go.mod", _go_mod(t))
                .when(m == "Cargo.toml", _cargo(t))
                .when(m == "package.json", _package_json(t))
                .when(m == "pom.xml", _pom(t))
                .when(m == "build.gradle", _gradle(t)))
    lang = F.try_element_at(F.create_map(*[F.lit(x) for kv in MANIFEST_LANGUAGE.items() for x in kv]), m)
    rows = manifests.select(*KEY, lang.alias("source_lang"), F.explode(F.array_distinct(packages)).alias("package"))
    return rows


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows of each partition by ``order``, with their 1-based ``rank``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
