"""Parsed rows hold the source's own text, and leave a worker in batches of limited size, however many files arrive at once."""

import pyarrow as pa

from transloom.operators import pyparse

LINES = 1500


def _batch(column: str, values: list[str]) -> pa.RecordBatch:
    n = len(values)
    return pa.RecordBatch.from_pydict({"repo": ["r"] * n, "path": [f"{i}.py" for i in range(n)], column: values})


def test_nodes_of_many_files_leave_in_small_batches():
    text = "\n".join(f"x{i} = {i}" for i in range(LINES))
    sizes = [b.num_rows for b in pyparse.nodes_of_batches([_batch("text", [text] * 30)])]
    assert sum(sizes) == 30 * (LINES + 1)
    assert max(sizes) <= pyparse.BATCH_ROWS + LINES


def test_files_with_long_values_leave_in_small_batches():
    text = "x = '" + "a" * (1 << 20) + "'"
    sizes = [b.num_rows for b in pyparse.nodes_of_batches([_batch("text", [text] * 12)])]
    assert sum(sizes) == 24
    assert max(sizes) <= 8


def test_nodes_of_many_documents_leave_in_small_batches():
    document = '{"kind": "module", "children": [' + ", ".join(['{"kind": "return"}'] * LINES) + "]}"
    sizes = [b.num_rows for b in pyparse.documents_to_rows([_batch("document", [document] * 30)])]
    assert sum(sizes) == 30 * (LINES + 1)
    assert max(sizes) <= pyparse.BATCH_ROWS + LINES


def test_node_text_is_cut_by_bytes_and_lines():
    text = "é = 'ü' + x\r\nfor i in (1,\r\n  é): pass\ry = (x)\n"
    rows = pa.Table.from_batches(pyparse.nodes_of_batches([_batch("text", [text])])).to_pylist()
    assert [(r["name"], r["value"], r["line"]) for r in rows[1:]] == [("é", "'ü' + x", 1), ("i", "(1,\r\n  é)", 2), ("y", "x", 4)]
