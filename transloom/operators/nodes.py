"""Syntax-node tables: Python nodes, parse status, the combined corpus, search and JSON.

Python files are parsed on executors by ``pyparse`` through ``mapInArrow``; the
other languages use the pattern extractors. Everything downstream of the node
table is ordinary DataFrame work.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transloom.operators import extract, pyparse

# Ship the parser by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(pyparse)

KEY = ["repo", "path"]
FILE_STATUS = ["ok", "parse_error", "unsupported", "skipped"]
# Languages with a node extractor.
PARSED_LANGUAGES = ["python", "java", "go", "rust"]


def _dealt(texts: DataFrame) -> DataFrame:
    """The files, dealt over all shuffle partitions.

    Parsing takes far longer than reading the same bytes, so it needs more tasks
    than adaptive execution makes for the size of the text. The hash is of another
    kind than that of joins: Spark drops a repartition by the keys of a join below it.
    """
    return texts.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(*KEY))


def python_nodes(texts: DataFrame) -> DataFrame:
    """Pre-order node rows of every Python file (``texts``: repo, path, language, text).

    Only the three needed columns cross into Python; the filter on language is
    applied before ``mapInArrow`` because filters do not move below it.
    """
    py = texts.filter(F.col("language") == "python").select(*KEY, "text")
    return _dealt(py).mapInArrow(pyparse.nodes_of_batches, pyparse.NODE_DDL)


def python_classes(texts: DataFrame) -> DataFrame:
    """Every class definition of every parsable Python file, at any depth."""
    py = texts.filter(F.col("language") == "python").select(*KEY, "text")
    return _dealt(py).mapInArrow(pyparse.classes_of_batches, pyparse.CLASS_DDL)


def tree_nodes(nodes: DataFrame) -> DataFrame:
    """Node rows of files that parsed: a file that fails has only its error row."""
    return nodes.filter(F.col("error").isNull())


def _with_status(files: DataFrame) -> DataFrame:
    """``repo, path, language, status, error`` of files whose ``error`` is that of their parser or extractor."""
    lang = F.col("language")
    status = (F.when(lang == "python", F.when(F.col("error").isNull(), "ok").otherwise("parse_error"))
              .when(lang.isin(*PARSED_LANGUAGES), "ok").otherwise("unsupported"))
    return files.select(*KEY, "language", status.alias("status"), "error")


def _no_extractor() -> Column:
    """The error of files in languages without a node extractor."""
    return F.when(~F.col("language").isin(*PARSED_LANGUAGES), F.concat(F.lit("no syntax extractor for language "), F.col("language")))


def parse_status(texts: DataFrame) -> DataFrame:
    """Status and error of every source file, from one pass over them.

    Python files are 'ok' or 'parse_error'; Java, Go and Rust are 'ok'; other languages are 'unsupported'. Only the text
    of Python files crosses into Python.
    """
    python_text = F.when(F.col("language") == "python", F.col("text")).alias("text")
    parsed = _dealt(texts.select(*KEY, "language", python_text)).mapInArrow(pyparse.status_of_batches, pyparse.STATUS_DDL)
    return _with_status(parsed.withColumn("error", F.coalesce("error", _no_extractor())))


_EXTRA_NULLS = [("docstring", "string"), ("type_name", "string"), ("value", "string"),
                ("import_names", "array<string>"), ("is_async", "boolean"), ("bases", "array<string>"),
                ("level", "int"), ("fn_index", "int"), ("parent_kind", "string"), ("parent_name", "string"),
                ("params", "array<struct<name:string,type_name:string>>")]


def _node(node_id, parent_id, last_id, ordinal, depth, kind, name, parent_kind=None, parent_name=None) -> Column:
    lit = lambda v, t: v if isinstance(v, Column) else F.lit(v).cast(t)
    return F.struct(lit(node_id, "int").alias("node_id"), lit(parent_id, "int").alias("parent_id"),
                    lit(last_id, "int").alias("last_id"), lit(ordinal, "int").alias("ordinal"),
                    lit(depth, "int").alias("depth"), lit(kind, "string").alias("kind"),
                    lit(name, "string").alias("name"), lit(parent_kind, "string").alias("parent_kind"),
                    lit(parent_name, "string").alias("parent_name"))


def _flat_nodes(rules: list[tuple[str, str]]) -> Column:
    """Module row plus one child per match (functions first, then structs), numbered from 1."""
    kids = F.concat(*[F.transform(extract._all(F.col("text"), pat, 1), extract._tagged(kind))
                      for kind, pat in rules])
    module = _node(0, None, F.size(kids), 0, 0, "module", None)
    return F.concat(F.array(module), F.transform(kids, lambda k, i: _node(
        i + 1, 0, i + 1, i, 1, k["kind"], k["name"], "module", None)))


def _java_tree() -> Column:
    """Module row, then each class followed by its copy of every method of the file."""
    classes = extract._all(F.col("text"), extract.JAVA_CLASS, 1)
    methods = extract._all(F.col("text"), extract.JAVA_METHOD, 1)
    width = F.size(methods) + 1
    module = _node(0, None, F.size(classes) * width, 0, 0, "module", None)
    per_class = F.transform(classes, lambda c, ci: F.concat(
        F.array(_node(1 + ci * width, 0, ci * width + width, ci, 1, "class", c, "module", None)),
        F.transform(methods, lambda m, mi: _node(2 + ci * width + mi, 1 + ci * width, 2 + ci * width + mi,
                                                 mi, 2, "function", m, "class", c))))
    return F.concat(F.array(module), F.flatten(per_class))


def light_nodes(texts: DataFrame) -> DataFrame:
    """Node rows of every non-Python source file in one projection (no join, no shuffle).

    Java, Go and Rust files get a module row and their pattern-matched nodes;
    other languages get a module row with an error.
    """
    lang = F.col("language")
    tree = (F.when(lang == "go", _flat_nodes(extract.GO_NODES))
            .when(lang == "rust", _flat_nodes(extract.RUST_NODES))
            .when(lang == "java", _java_tree())
            .otherwise(F.array(_node(0, None, 0, 0, 0, "module", None))))
    rows = (texts.filter(lang != "python")
            .select(*KEY, "language", _no_extractor().alias("error"), F.explode(tree).alias("n")))
    return rows.select(*KEY, "language", "n.*", F.when(F.col("n.node_id") == 0, F.col("error")).alias("error"),
                       F.lit(0).alias("line"),
                       *[F.lit(None).cast(t).alias(c) for c, t in _EXTRA_NULLS if c not in ("parent_kind", "parent_name")])


def corpus_nodes(texts: DataFrame) -> DataFrame:
    """Node rows of every source file, all languages in one schema.

    Python files get their full tree from the parser; the other languages come
    from one projection over their text. Every file has a module row (node 0),
    which carries the error of a file that could not be parsed or has no
    extractor, so the table accounts for every file.
    """
    py = python_nodes(texts).withColumn("language", F.lit("python"))
    return py.unionByName(light_nodes(texts).select(*py.columns))


def file_status(corpus: DataFrame) -> DataFrame:
    """``repo, path, language, status, error`` of every file from its module row."""
    return _with_status(corpus.filter(F.col("node_id") == 0))


def find_nodes(nodes: DataFrame, kind: str, roots: DataFrame | None = None) -> DataFrame:
    """Nodes of ``kind`` in the given files, or inside the given subtrees (roots included).

    ``roots`` has ``repo, path, node_id`` of start nodes. Their subtree is the id
    range up to their ``last_id``, so the search is an equi-join on the file plus
    a range condition, not a recursive walk.
    """
    hits = nodes.filter(F.col("kind") == kind)
    if roots is None:
        return hits
    r = (roots.select(*KEY, F.col("node_id").alias("root_id"))
         .join(nodes.select(*KEY, F.col("node_id").alias("root_id"), F.col("last_id").alias("root_last")),
               [*KEY, "root_id"])
         .withColumnRenamed("repo", "r_repo").withColumnRenamed("path", "r_path"))
    cond = ((hits.repo == F.col("r_repo")) & (hits.path == F.col("r_path"))
            & (hits.node_id >= F.col("root_id")) & (hits.node_id <= F.col("root_last")))
    return hits.join(r, cond).select(*hits.columns, "root_id")


# ---------------------------------------------------------------------------------------
# Nested JSON documents.
# ---------------------------------------------------------------------------------------

DOC_FIELDS = pyparse.DOC_FIELDS


def nodes_to_json(nodes: DataFrame) -> DataFrame:
    """One nested JSON document per file: ``repo, path, document``.

    Each node becomes its own JSON object text with an opened ``children``
    list; the number of lists and objects to close after it is the drop in
    depth to the next node in pre-order (``lead``). Joining the pieces in
    node order per file gives the nested document without any recursion.
    """
    w = Window.partitionBy(*KEY).orderBy("node_id")
    own = F.to_json(F.struct(*[F.col(c) for c in DOC_FIELDS]), {"ignoreNullFields": "false"})
    opened = F.concat(F.expr("substring(own, 1, length(own) - 1)"), F.lit(',"children":['))
    nxt = F.lead("depth").over(w)
    closes = F.when(nxt.isNull(), F.col("depth") + 1).otherwise(F.col("depth") - nxt + 1)
    piece = F.concat(F.col("opened"), F.repeat(F.lit("]}"), closes),
                     F.when(nxt.isNotNull() & (closes > 0), F.lit(",")).otherwise(F.lit("")))
    d = nodes.select(*KEY, "node_id", "depth", own.alias("own")).withColumn("opened", opened)
    d = d.withColumn("piece", piece)
    doc = d.groupBy(*KEY).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("node_id", "piece"))), lambda s: s["piece"]), "").alias("document"))
    return doc


_DOC_NODE_SCHEMA = T.StructType([
    T.StructField("repo", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("node_id", T.IntegerType()), T.StructField("parent_id", T.IntegerType()),
    T.StructField("last_id", T.IntegerType()), T.StructField("ordinal", T.IntegerType()),
    T.StructField("depth", T.IntegerType()), T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("docstring", T.StringType()),
    T.StructField("type_name", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("import_names", T.ArrayType(T.StringType())), T.StructField("line", T.IntegerType()),
    T.StructField("is_async", T.BooleanType()), T.StructField("bases", T.ArrayType(T.StringType())),
    T.StructField("level", T.IntegerType()), T.StructField("error", T.StringType()),
])

def nodes_from_json(documents: DataFrame) -> DataFrame:
    """Node rows of nested documents (``repo, path, document``), pre-order numbered.

    A missing kind reads as 'module' and an unknown one as 'unknown'; a document
    that is not valid JSON becomes one module row with the error.
    """
    return documents.select(*KEY, "document").mapInArrow(pyparse.documents_to_rows, _DOC_NODE_SCHEMA)
