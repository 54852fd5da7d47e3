"""Near copies and benchmark passages, against hand-made groups and brute force."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from orderlake.llm import contamination

SCHEMA = "doc_id long, text string, node string, component string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def edited(text: list[str], at: list[int]) -> str:
    return " ".join(f"changed{i}" if i in at else w for i, w in enumerate(text))


@pytest.fixture(scope="module")
def docs(spark):
    # Made up: two groups of copies, texts that share a passage, and odd rows.
    a, b, passage = words(1, 200), words(2, 90), words(3, 60)
    rows = [(1, " ".join(a)), (2, edited(a, [50])), (3, edited(a, [120, 121])), (4, " ".join(a)), (5, " ".join(b)),
            (6, edited(b, [3])), *((10 + i, " ".join(words(20 + i, 100) + passage)) for i in range(12)),
            (30, None), (31, None), (32, ""), (33, ""), (34, "one"), (35, "ONE!"), (36, "x " * 30_000), (4, " ".join(a)),
            (None, " ".join(b)), (None, "alone here")]
    return spark.createDataFrame([(*r, "n", "c") for r in rows], SCHEMA)


def test_passages(spark):
    item = " ".join(words(50, 30))
    typos = item[:40] + "#" + item[41:90] + item[92:]
    rows = [(1, f"{'start ' * 40}{item.upper()} end"), (2, f"before {typos}"), (3, item[:len(item) // 2]), (4, None), (5, ""),
            (6, " ".join(words(51, 400))), (7, "z" * 140_000 + item), (8, "say yes")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, passages string")
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "yes"), (1, item)], "item_id long, text string")
    for block in (2_000_000, 100):  # in one block and in several
        found = {r.doc_id: [(p.item_id, p.start, p.edits) for p in r.found]
                 for r in contamination.with_passages(docs, items, "found", block_chars=block).collect() if r.found}
        assert found == {1: [(1, 240, 0)], 2: [(1, 7, 3)], 3: [(1, 0, 0)], 7: [(1, 140_000, 0)], 8: [(4, 4, 0)]}
    kept = contamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 8]
    assert contamination.drop_contaminated(docs, items.limit(0)).count() == len(rows)


def test_edit_counts_equal_full_table():
    rng = np.random.default_rng(1)
    for _ in range(300):
        item, text = rng.integers(0, 4, rng.integers(1, 40)).tolist(), rng.integers(0, 4, rng.integers(0, 60)).tolist()
        row = list(range(len(item) + 1))
        least = row[-1]
        for point in text:
            new = [0]
            for i, own in enumerate(item):
                new.append(min(row[i] + (own != point), row[i + 1] + 1, new[i] + 1))
            row, least = new, min(least, new[-1])
        if least < len(item):
            assert contamination._occurs(item, text, least) and (not least or not contamination._occurs(item, text, least - 1))


def test_passages_column_is_replaced(spark):
    docs = spark.createDataFrame([("old", 1, "some text here")], "passages string, doc_id long, text string")
    items = spark.createDataFrame([(5, "text here")], "item_id long, text string")
    found = contamination.with_passages(docs, items)
    assert found.columns == ["doc_id", "text", "passages"] and found.first().passages[0].item_id == 5


def test_quoted_parts_of_items():
    long, other = words(60, 200), " ".join(words(61, 300))
    unbroken = "".join(words(62, 60))
    index = contamination.PassageIndex([(1, " ".join(long)), (2, unbroken)])
    ids = lambda quote: [p["item_id"] for p in index.search(f"{other} {quote} {other}")]
    for at in range(0, 187, 17):
        quote = " ".join(long[at:at + 13])
        assert ids(quote) == ids(quote[:20] + "#" + quote[21:]) == [1]
        assert ids(" ".join(long[at:at + 6])) == []
    assert ids(unbroken[31:111]) == [2] and ids(unbroken[31:71]) == []
    found, = index.search(f"{other} {' '.join(long[50:63])}")
    assert abs(found["start"] - len(other)) < 15 and found["stop"] - found["start"] >= 60 and found["edits"] <= 1


def test_short_and_blank_items(spark):
    docs = spark.createDataFrame([(1, "Bananas cost 420"), (2, "it was 42, a\tB"), (3, " " * 20)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (2, " 42\n"), (3, " "), (4, "\n" + " " * 12), (5, "a b")], "item_id long, text string")
    found = {r.doc_id: {(p.item_id, p.start, p.stop) for p in r.passages} for r in contamination.with_passages(docs, items).collect()}
    assert found == {1: set(), 2: {(1, 11, 12), (2, 7, 9), (5, 11, 14)}, 3: set()}
    assert contamination.drop_contaminated(docs, items).count() == 3
