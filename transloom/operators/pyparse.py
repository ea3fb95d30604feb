"""Python source to flat syntax-node rows, parsed on executors with the standard ``ast``.

A ``StructType`` cannot be recursive, so a file's tree is stored as rows in
pre-order: ``node_id`` is the pre-order position (the module is 0), ``parent_id``
its parent, ``last_id`` its last descendant (so a subtree is the id range
``[node_id, last_id]``), ``ordinal`` the position among siblings and ``depth``.

The tree descends only into module, class and function bodies; every other
statement is a leaf. Classes list their decorators before their body and
functions their ordinary positional parameters before theirs. ``params`` repeats a
function's parameters, and lists a class's annotated fields. A file that does
not parse yields a single module row carrying the error, so one bad file never
fails a task.

Batches arrive as Arrow record batches (``mapInArrow``), and only
``repo, path, text`` cross into Python. This module imports nothing from the
package, so workers can run it without the package installed.
"""

from __future__ import annotations

import ast
import gc
import json
import re
from itertools import accumulate

import pyarrow as pa

NODE_FIELDS = [
    ("repo", pa.string()), ("path", pa.string()),
    ("node_id", pa.int32()), ("parent_id", pa.int32()), ("last_id", pa.int32()),
    ("ordinal", pa.int32()), ("depth", pa.int32()),
    ("kind", pa.string()), ("name", pa.string()), ("docstring", pa.string()),
    ("type_name", pa.string()), ("value", pa.string()),
    ("import_names", pa.list_(pa.string())), ("line", pa.int32()),
    ("is_async", pa.bool_()), ("bases", pa.list_(pa.string())), ("level", pa.int32()),
    ("fn_index", pa.int32()), ("error", pa.string()),
    ("parent_kind", pa.string()), ("parent_name", pa.string()),
    ("params", pa.list_(pa.struct([("name", pa.string()), ("type_name", pa.string())]))),
]
NODE_ARROW_SCHEMA = pa.schema(NODE_FIELDS)

NODE_DDL = (
    "repo string, path string, node_id int, parent_id int, last_id int, ordinal int, depth int, "
    "kind string, name string, docstring string, type_name string, value string, "
    "import_names array<string>, line int, is_async boolean, bases array<string>, level int, "
    "fn_index int, error string, parent_kind string, parent_name string, "
    "params array<struct<name:string,type_name:string>>"
)

CLASS_FIELDS = [("repo", pa.string()), ("path", pa.string()), ("line", pa.int32()),
                ("name", pa.string()), ("bases", pa.list_(pa.string()))]
CLASS_ARROW_SCHEMA = pa.schema(CLASS_FIELDS)
CLASS_DDL = "repo string, path string, line int, name string, bases array<string>"

# Statement classes and the node kind each becomes; anything else is 'unknown'.
STATEMENT_KINDS = {
    ast.ClassDef: "class", ast.FunctionDef: "function", ast.AsyncFunctionDef: "function",
    ast.Import: "import", ast.ImportFrom: "import", ast.Assign: "assign", ast.Return: "return",
    ast.If: "if", ast.For: "for", ast.While: "while", ast.Try: "try_catch",
    ast.TryStar: "try_catch",
}


#: Rows, and characters of source text, after which found rows leave a worker. Input batches may hold thousands of large files.
BATCH_ROWS, BATCH_CHARS = 10_000, 1 << 22

# A line with its end, as the tokenizer splits them.
_LINE = re.compile(rb"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+")


def squeeze(text: str | None) -> str | None:
    """The text with all white space removed."""
    return None if text is None else "".join(text.split())


class Source:
    """Looks up the source text of syntax nodes.

    ``ast.get_source_segment`` splits the whole text on every call, which is
    quadratic for large files; here the start of every line is found once. Node
    columns are UTF-8 byte offsets, so segments are cut from the encoded text.
    """

    def __init__(self, text: str):
        self._bytes, self._ascii, self._starts = text.encode(), text.isascii(), None

    def segment(self, node) -> str | None:
        """The node's text, or None without a node."""
        if node is None:
            return None
        if self._ascii and type(node) is ast.Name:
            return node.id
        if self._starts is None:
            self._starts = list(accumulate(map(len, _LINE.findall(self._bytes)), initial=0))
        return self._bytes[self._starts[node.lineno - 1] + node.col_offset:self._starts[node.end_lineno - 1] + node.end_col_offset].decode()


def _dotted(expr) -> str | None:
    """'a.b.C' for a plain or dotted name, else None."""
    parts = []
    while isinstance(expr, ast.Attribute):
        parts.append(expr.attr)
        expr = expr.value
    if isinstance(expr, ast.Name):
        parts.append(expr.id)
        return ".".join(reversed(parts))
    return None


def _bases(node: ast.ClassDef) -> list[str]:
    return [b for b in map(_dotted, node.bases) if b is not None]


def _row(node_id, parent_id, ordinal, depth, kind, name=None, docstring=None, type_name=None, value=None, import_names=None, line=0,
         is_async=None, bases=None, level=None, fn_index=None, error=None, parent_kind=None, parent_name=None, params=None) -> list:
    """A node's values in the order of ``NODE_FIELDS``, but for repository and path. It is its own last descendant until more are found."""
    return [node_id, parent_id, node_id, ordinal, depth, kind, name, docstring, type_name, value, import_names, line,
            is_async, bases, level, fn_index, error, parent_kind, parent_name, params]


_LAST_ID = 2


def _statement(source: Source, kind: str, node) -> tuple:
    """Name, value, imported names and level of a statement without children."""
    text = source.segment
    if kind == "assign":
        return ", ".join([text(t) for t in node.targets]), text(node.value), None, None
    if kind == "return":
        return None, text(node.value), None, None
    if kind == "import":
        names = [a.name for a in node.names]
        return (None, None, names, 0) if type(node) is ast.Import else (node.module, None, names, node.level)
    if kind in ("if", "while"):
        return None, text(node.test), None, None
    if kind == "for":
        return text(node.target), text(node.iter), None, None
    if kind == "try_catch":
        return None, str(len(node.handlers)), None, None
    return type(node).__name__, None, None, None


def file_nodes(text: str) -> list[list]:
    """Pre-order node rows of one file (a single error row if it does not parse)."""
    try:
        tree = ast.parse(text)
    except Exception as exc:  # any failure to parse becomes the file's error row
        return _error_nodes(f"{type(exc).__name__}: {exc}")
    source, functions = Source(text), 0
    rows = [_row(0, None, 0, 0, "module", docstring=ast.get_docstring(tree))]

    def add(body: list, parent: int, first: int, depth: int, parent_kind: str, parent_name: str | None) -> None:
        """Rows of a block's statements. The parser allows 100 levels of blocks, so this can't recurse deeply."""
        nonlocal functions
        for ordinal, node in enumerate(body, first):
            kind, node_id = STATEMENT_KINDS.get(type(node), "unknown"), len(rows)
            if kind == "class":
                # Plain names with an annotation are the class's fields; the last annotation of a name counts.
                fields = {n.target.id: squeeze(source.segment(n.annotation)) for n in node.body if type(n) is ast.AnnAssign and n.simple}
                row = _row(node_id, parent, ordinal, depth, kind, node.name, ast.get_docstring(node), line=node.lineno, bases=_bases(node),
                           parent_kind=parent_kind, parent_name=parent_name, params=[{"name": n, "type_name": t} for n, t in fields.items()])
                own = [_row(node_id + 1 + i, node_id, i, depth + 1, "decorator", value=source.segment(d), line=d.lineno, parent_kind=kind, parent_name=node.name)
                       for i, d in enumerate(node.decorator_list)]
            elif kind == "function":
                # A function row also lists its parameters, so signature work needs no join.
                params = [{"name": a.arg, "type_name": squeeze(source.segment(a.annotation))} for a in node.args.args]
                row = _row(node_id, parent, ordinal, depth, kind, node.name, ast.get_docstring(node), squeeze(source.segment(node.returns)), line=node.lineno,
                           is_async=type(node) is ast.AsyncFunctionDef, fn_index=functions, parent_kind=parent_kind, parent_name=parent_name, params=params)
                own = [_row(node_id + 1 + i, node_id, i, depth + 1, "parameter", p["name"], type_name=p["type_name"], line=a.lineno, parent_kind=kind, parent_name=node.name)
                       for i, (a, p) in enumerate(zip(node.args.args, params))]
                functions += 1
            else:
                name, value, names, level = _statement(source, kind, node)
                rows.append([node_id, parent, node_id, ordinal, depth, kind, name, None, None, value, names, node.lineno,
                             None, None, level, None, None, parent_kind, parent_name, None])
                continue
            rows.append(row)
            rows.extend(own)
            add(node.body, node_id, len(own), depth + 1, kind, node.name)
            row[_LAST_ID] = len(rows) - 1

    add(tree.body, 0, 0, 1, "module", None)
    rows[0][_LAST_ID] = len(rows) - 1
    return rows


def file_classes(text: str) -> list[list]:
    """Every class definition of a parsable file, at any depth: line, name, plain bases."""
    try:
        tree = ast.parse(text)
    except Exception:
        return []
    return [[node.lineno, node.name, _bases(node)] for node in ast.walk(tree) if isinstance(node, ast.ClassDef)]


STATUS_DDL = "repo string, path string, language string, error string"


def parse_error(source: str) -> str | None:
    """Why the text is no Python, or None if it is."""
    try:
        ast.parse(source)
    except Exception as exc:  # any failure to parse is the file's error
        return _storable(f"{type(exc).__name__}: {exc}")
    return None


def _storable(value):
    """The value with lone surrogates, which source literals may hold but UTF-8 can't, replaced by '?'."""
    if isinstance(value, str):
        return value if value.isascii() else value.encode("utf-8", "replace").decode()
    if isinstance(value, list):
        return [_storable(v) for v in value]
    if isinstance(value, dict):
        return {k: _storable(v) for k, v in value.items()}
    return value


def _error_nodes(error: str) -> list[list]:
    """The only node of a file that can't be read."""
    return [_row(0, None, 0, 0, "module", error=error)]


def _record_batch(columns, schema: pa.Schema) -> pa.RecordBatch:
    try:
        arrays = [pa.array(values, field.type) for values, field in zip(columns, schema)]
    except UnicodeEncodeError:
        arrays = [pa.array(_storable(list(values)), field.type) for values, field in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _emit(batches, per_file, schema, failed):
    """The rows of each file, in batches of limited size, so that memory follows the largest file and not their number."""
    repos, paths, found, chars = [], [], [], 0
    for batch in batches:
        for repo, path, text in zip(*(batch.column(c) for c in ("repo", "path", "text"))):
            repo, path, text = repo.as_py(), path.as_py(), text.as_py() or ""
            gc.disable()  # syntax trees hold no cycles, and looking for some takes longer than parsing
            try:
                rows = per_file(text)
            except Exception as exc:  # one file's failure is its own row, never the job's
                rows = failed(f"{type(exc).__name__}: {exc}")
            finally:
                gc.enable()
            repos += [repo] * len(rows)
            paths += [path] * len(rows)
            found += rows
            chars += len(text)
            if len(found) >= BATCH_ROWS or chars >= BATCH_CHARS:
                yield _record_batch([repos, paths, *zip(*found)], schema) if found else _record_batch([[]] * len(schema), schema)
                repos, paths, found, chars = [], [], [], 0
    if found:
        yield _record_batch([repos, paths, *zip(*found)], schema)


def nodes_of_batches(batches):
    """``mapInArrow`` body: ``repo, path, text`` batches to node-row batches."""
    yield from _emit(batches, file_nodes, NODE_ARROW_SCHEMA, _error_nodes)


def status_of_batches(batches):
    """``mapInArrow`` body: a row per file of ``repo, path, language, text``, with the parse error of Python files."""
    for batch in batches:
        files = zip(batch.column("language").to_pylist(), batch.column("text").to_pylist())
        errors = [parse_error(text or "") if language == "python" else None for language, text in files]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(errors, pa.string())], ["repo", "path", "language", "error"])


def classes_of_batches(batches):
    """``mapInArrow`` body: ``repo, path, text`` batches to class-row batches."""
    yield from _emit(batches, file_classes, CLASS_ARROW_SCHEMA, lambda error: [])


# ---------------------------------------------------------------------------------------
# Nested node documents back to rows.
# ---------------------------------------------------------------------------------------

# Node fields a document carries besides its children.
DOC_FIELDS = ["kind", "name", "docstring", "type_name", "value", "import_names", "line",
              "is_async", "bases", "level", "error"]

# Node kinds a document may carry; others read back as 'unknown', a missing kind as 'module'.
KNOWN_KINDS = ["module", "class", "function", "method", "parameter", "decorator", "import", "assign",
               "return", "if", "for", "while", "try_catch", "list_comp", "field", "variable", "call", "binary_op",
               "unary_op", "literal", "identifier", "block", "lambda", "unknown"]


def flatten_document(doc: str):
    root = json.loads(doc)
    out = []
    stack = [(root, None, 0, 0)]
    while stack:
        node, parent, ordinal, depth = stack.pop()
        node_id = len(out)
        kind = node.get("kind")
        kind = "module" if kind is None else (kind if kind in KNOWN_KINDS else "unknown")
        row = {f: node.get(f) for f in DOC_FIELDS}
        row.update(kind=kind, node_id=node_id, parent_id=parent, ordinal=ordinal, depth=depth,
                   last_id=node_id)
        out.append(row)
        kids = node.get("children") or []
        stack.extend(reversed([(k, node_id, i, depth + 1) for i, k in enumerate(kids)]))
    open_ids: list[int] = []
    for row in out:
        while open_ids and out[open_ids[-1]]["depth"] >= row["depth"]:
            out[open_ids.pop()]["last_id"] = row["node_id"] - 1
        open_ids.append(row["node_id"])
    for i in open_ids:
        out[i]["last_id"] = len(out) - 1
    return out


_DOCUMENT_SCHEMA = pa.schema([NODE_ARROW_SCHEMA.field(n) for n in (
    "repo", "path", "node_id", "parent_id", "last_id", "ordinal", "depth", "kind", "name", "docstring", "type_name", "value",
    "import_names", "line", "is_async", "bases", "level", "error")])


def documents_to_rows(batches):
    """``mapInArrow`` body: the nodes of ``repo, path, document``. A document that can't be read, or holds values of other types, is one error row."""
    named = lambda rows: _record_batch([[repo] * len(rows), [path] * len(rows), *zip(*rows)], _DOCUMENT_SCHEMA)
    joined = lambda: pa.Table.from_batches(found, _DOCUMENT_SCHEMA).combine_chunks().to_batches()
    found, n_rows, chars = [], 0, 0
    for batch in batches:
        for repo, path, doc in zip(*(batch.column(c) for c in ("repo", "path", "document"))):
            repo, path, doc = repo.as_py(), path.as_py(), doc.as_py()
            try:
                found.append(named([[row[f] for f in _DOCUMENT_SCHEMA.names[2:]] for row in flatten_document(doc)]))
            except Exception as exc:  # a broken document is its own row, never the job's failure
                row = dict(zip(NODE_ARROW_SCHEMA.names[2:], _error_nodes(f"{type(exc).__name__}: {exc}")[0]))
                found.append(named([[row[f] for f in _DOCUMENT_SCHEMA.names[2:]]]))
            n_rows, chars = n_rows + found[-1].num_rows, chars + len(doc or "")
            if n_rows >= BATCH_ROWS or chars >= BATCH_CHARS:
                yield from joined()
                found, n_rows, chars = [], 0, 0
    yield from joined()
