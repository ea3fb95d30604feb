"""Types at any depth, class fields, and the structs that hold them. The Python sources are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from transloom.operators import nodes, typeterms

MAPPINGS = {"rust": {"int": "i64", "str": "String", "None": "()", "List[bytes]": "Blobs", "list": "Vec"}, "go": {"int": "int64", "str": "string", "None": "nil"}}

ANNOTATIONS = {
    "int": ("i64", "int64"), "User": ("User", "User"), None: ("()", "interface{}"), "'User'": ("User", "User"), "": ("", ""),
    "Dict[str,List[int]]": ("HashMap<String, Vec<i64>>", "map[string][]int64"),
    "Optional[dict[str,Optional[User]]]": ("Option<HashMap<String, Option<User>>>", "*map[string]*User"),
    "None|int": ("Option<i64>", "*int64"), "list[int]|None": ("Option<Vec<i64>>", "*[]int64"), "Union[None,List[str|None]]": ("Option<Vec<Option<String>>>", "*[]*string"),
    "List[List[bytes]]": ("Vec<Blobs>", "[][]bytes"), "typing.List[a.B]": ("Vec<a.B>", "[]a.B"),
    "Callable[[int],str]": ("Callable<(i64), String>", "Callable[struct{ F0 int64 }, string]"),
    "Tuple[int,...]": ("(i64, ...)", "struct{ F0 int64; F1 ... }"), "Literal[1]": ("Literal<1>", "Literal[1]"), "Set[int]": ("HashSet<i64>", "map[int64]bool"),
}
BROKEN = ["List[", "]", "|", "a|", "[,]", "x]y[z", "Dict[int]", "'", "int|str|None", "List[]"]

SOURCE = '''
class Store(Base):
    """Keeps items."""
    items: Dict[str, List[int]]
    size: int = 0
    items: Optional[Item]
    self.other: int = 1
    limit = 5

    def add(self, key: str, many: List[int]) -> Optional[int]:
        note: int = 1
        return None

class Empty:
    pass

def build():
    class Inner:
        é: "Store"
    if True:
        class Hidden:
            x: int
'''


@pytest.fixture(scope="module")
def effective(spark):
    rows = [("type", "python", lang, a, b) for lang, names in MAPPINGS.items() for a, b in names.items()]
    return spark.createDataFrame(rows, "kind string, source_lang string, target_lang string, source_name string, target_name string")


@pytest.fixture(scope="module")
def tree(spark):
    texts = spark.createDataFrame([("r", "a.py", "python", SOURCE)], "repo string, path string, language string, text string")
    return nodes.corpus_nodes(texts)


def test_types_at_any_depth(spark):
    table = spark.createDataFrame([(a,) for a in [*ANNOTATIONS, *BROKEN]], "a string")
    tmap = {lang: F.create_map(*[F.lit(x) for pair in names.items() for x in pair]) for lang, names in MAPPINGS.items()}
    got = {r.a: (r.rust, r.go) for r in table.select("a", *[typeterms.target_type(tmap[t], F.col("a"), F.lit(t)).alias(t) for t in ("rust", "go")]).collect()}
    assert {a: got[a] for a in ANNOTATIONS} == ANNOTATIONS
    assert all(None not in got[a] for a in BROKEN)


def test_class_fields(tree, effective):
    got = {tuple(r)[2:] for r in typeterms.class_fields(tree, effective).collect() if r.target_lang == "rust"}
    assert got == {(2, "Store", "items", 0, "Optional[Item]", "rust", "Option<Item>"), (2, "Store", "size", 1, "int", "rust", "i64"),
                   (18, "Inner", "é", 0, '"Store"', "rust", "Store")}
