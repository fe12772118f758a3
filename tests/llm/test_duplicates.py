"""Exact copies, near copies and repeated passages against brute force."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from riverbend.llm import near_dedup, repeated_text
from riverbend.llm.exact_dedup import EXACT_COPIES_SQL, document_copies, exact_duplicates
from riverbend.llm.near_dedup import NearDuplicates, near_duplicate_documents, near_duplicates
from riverbend.llm.packed import pieces
from riverbend.llm.repeated_text import Repeats, remove_repeats


def _texts(df):
    return {r["doc_id"]: r["text"] or "" for r in df.select("doc_id", "text").collect()}


def test_exact_copies_match_sql(spark, sf001, odd):
    import duckdb
    for tables in (sf001, odd):
        sql = EXACT_COPIES_SQL.replace("FROM documents", f"FROM '{tables}/documents.parquet'")
        assert sorted(map(tuple, document_copies(spark, tables).collect())) == sorted(duckdb.sql(sql).fetchall())


def test_exact_copies_of_odd_rows(odd_documents, no_documents):
    rows = exact_duplicates(odd_documents).collect()
    found = defaultdict(set)
    for r in rows:
        found[r["doc_id"]].add((r["keep_id"], r["group_size"], r["kept"]))
    assert len(rows) == odd_documents.count()
    assert found[1] == {(2, 2, False)} and found[2] == {(2, 2, True)}
    assert found[4] == {(5, 2, False)}, "null counts as empty"
    assert found[11] == {(11, 2, True)}, "a repeated row is a copy of itself"
    assert found[None] == {(None, 1, True)}, "rows without an id are left alone"
    assert exact_duplicates(no_documents).count() == 0


def test_exact_copies_use_no_python(spark, sf001):
    plan = document_copies(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def _components(texts, width, percent):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc, text in texts.items():
        words = re.findall("[^\x20\x09-\x0D]+", text.translate(fold))
        n = min(width, len(words))
        sets[doc] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    component = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {doc: new if c == old else c for doc, c in component.items()}
    return {doc: (len(sets[doc]), component[doc]) for doc in sets}


def test_near_copies_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("doc_id < 400")
    found = near_duplicates(docs, how=NearDuplicates(shingle_words=2)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _components(_texts(docs), 2, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_copies_linked_only_through_others(spark):
    """A chain in which only neighbours are alike, beside a text that fails with the bucket's first id."""
    words = [f"w{i}" for i in range(140)]
    rows = [(i, " ".join(words[3 * i:3 * i + 80])) for i in range(12)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    expected = _components(dict(rows), 2, 80)
    found = near_duplicates(docs, how=NearDuplicates(shingle_words=2, block=3)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {doc: c for doc, (_, c) in expected.items()} \
        == dict.fromkeys(range(12), 0)


def test_near_copies_among_texts_of_one_template(spark, prose, monkeypatch):
    """Made-up texts that share a long template, so they fill large buckets, with a few near copies among them."""
    template = prose(1, 150)
    texts = {i: f"{template} {prose(100 + i, 60)}" for i in range(400)}
    texts |= {1000 + i: f"{texts[i]} and some more" for i in range(0, 400, 40)}
    compared = []
    plain = near_dedup.compare_blocks
    monkeypatch.setattr(near_dedup, "compare_blocks",
                        lambda members, how: compared.append(members.count()) or plain(members, how))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates(docs, how=NearDuplicates(shingle_words=2, block=16)).collect()
    expected = _components(texts, 2, 80)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert len({component for _, component in expected.values()}) == 400
    assert compared and max(compared) < len(texts), "only texts that share rare shingles are compared"


def test_near_copies_of_odd_rows(odd_documents, no_documents):
    found = defaultdict(set)
    for r in near_duplicates(odd_documents).collect():
        found[r["doc_id"]].add((r["component_id"], r["kept"]))
    assert found[2] == found[3] == {(1, False)} and found[13] == {(12, False)}
    assert found[4] == {(4, True)} and found[5] == {(5, True)} and found[6] == {(6, True)}
    assert found[11] == {(11, True)} and found[None] == {(None, True)}
    assert near_duplicates(no_documents).count() == 0


def _without_repeats(texts, length):
    seen, result = {}, {}
    for doc in sorted(texts):
        data = texts[doc].encode()
        covered = bytearray(len(data))
        own = {data[i:i + length] for i in range(len(data) - length + 1)}
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                covered[i:i + length] = b"\1" * length
        seen.update(dict.fromkeys(own - seen.keys(), doc))
        spans = [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(covered))]
        result[doc] = (len(data), spans, bytes(c for c, gone in zip(data, covered) if not gone))
    return result


@pytest.mark.parametrize("how", [Repeats(), Repeats(passes=1, members=3), Repeats(length=32, head=13)])
def test_repeated_text_matches_brute_force(spark, sf001, how):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("doc_id < 300")
    found = remove_repeats(docs, how=how).collect()
    assert {r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in found} \
        == _without_repeats(_texts(docs), how.length)


def test_surroundings_that_meet_in_a_task_are_bounded(spark, prose, monkeypatch):
    """Made-up documents that share a passage between different texts."""
    compare = repeated_text._compare_windows

    def checked(how):
        run = compare(how)

        def bounded(batches):
            batches = list(batches)
            heads = [head for batch in batches for head in batch.column(0).to_pylist()]
            if any(heads.count(head) > how.members for head in set(heads)):
                raise ValueError("too many surroundings of one anchor in a task")
            yield from run(iter(batches))
        return bounded

    monkeypatch.setattr(repeated_text, "_compare_windows", checked)
    texts = {i: f"{prose(i, 9)} {prose(99, 30)} {prose(50 + i, 9)}" for i in range(40)}
    rows = remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                          how=Repeats(members=10)).collect()
    assert {r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in rows} \
        == _without_repeats(texts, 50)


def test_repeated_text_of_odd_rows(odd_documents, no_documents):
    rows = remove_repeats(odd_documents).collect()
    texts = {doc: text for doc, text in _texts(odd_documents).items() if doc is not None}
    expected = _without_repeats(texts, 50)
    for r in rows:
        if r["doc_id"] is None:
            assert not r["removed"]
        else:
            assert (r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) == expected[r["doc_id"]]
    assert len(rows) == odd_documents.count()
    assert remove_repeats(no_documents).count() == 0


def test_near_copies_of_the_tables_are_consistent(spark, odd):
    rows = near_duplicate_documents(spark, odd).collect()
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert {r["component_id"] for r in rows} == kept


def test_a_string_of_rank_zero_is_an_anchor(monkeypatch):
    """The ranks are shifted so that one string of the passage gets the least or the largest of all ranks."""
    passage = "".join(chr(97 + i * i % 23) for i in range(50)).encode()
    piece = next(pieces(pa.array([passage, passage])))
    plain = repeated_text.string_ranks
    for place in range(31):
        for rank in (0, 2 ** 32 - 1):
            shift = np.uint32(rank) - plain(piece.data[:piece.size], 20)[place:place + 1]
            monkeypatch.setattr(repeated_text, "string_ranks", lambda data, length: plain(data, length) + shift)
            text = repeated_text.anchors(piece, Repeats())[2]
            assert set(text.tolist()) == {0, 1}
