"""Chat records, archive derivatives, decontamination, mixing and the pipeline."""

import hashlib
import json
import re
from collections import defaultdict

import corpus_pipeline
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riverbend.llm.chat_format import CONTROL_STRINGS, format_chats, format_conversations, read_turns, write_turns
from riverbend.llm.decontamination import contaminated_documents, find_contamination, remove_contamination
from riverbend.llm.mixing import mix_sources
from riverbend.llm.warc import build_derivatives, read_page, warc_bytes

pieces = st.one_of(st.text(), st.sampled_from([*CONTROL_STRINGS, "\\", "\n", "<\\s>", "[\\\\INST]"]))


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\\n\nb"]), st.lists(pieces).map("".join))))
def test_turns_survive_the_round_trip(turns):
    formatted, spans = write_turns(turns)
    assert read_turns(formatted) == turns
    assert len(spans) == sum(role == "assistant" for role, _ in turns)


def test_layouts_give_the_same_turns(spark):
    """Made-up chat records in the layouts that training sets use."""
    records = [
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "hello"}]},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "hello"}], "id": "7"},
        {"instruction": "hi", "output": "hello"}, {"prompt": "hi", "completion": "hello"},
        {"question": "hi", "answer": "hello", "source": "x"},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    odd = [(90, None), (91, "not json"), (92, '{"unheard": [1, {"of": null}]}'), (93, "[]"), (94, '{"messages": []}')]
    found = {r["id"]: r for r in format_chats(spark.createDataFrame(rows + odd, "id int, record string")).collect()}
    assert {found[i]["formatted"] for i in range(5)} == {write_turns([("user", "hi"), ("assistant", "hello")])[0]}
    assert found[92]["fingerprint"] and found[92]["formatted"] is None and found[91]["fingerprint"] is None
    assert found[94]["formatted"] == ""


def test_conversations_match_their_rows(spark, odd):
    rows = spark.read.parquet(f"{odd}/conversations.parquet")
    turns = defaultdict(list)
    for r in rows.collect():
        turns[r["conv_id"]].append((r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or ""))
    for r in format_conversations(rows).collect():
        own = [t[2:] for t in sorted(turns.pop(r["conv_id"]))]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r["n_turns"], r["loss_chars"]) == (len(own), len(learned))
        assert r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert not turns


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>T</title><meta charset=utf-8><body><p>one<p>two", "one\ntwo"),
    ("<head><title>T</title><style>p {}</style><p>one</p>two", "one\ntwo"),
    ("<head><title>T</title></head>one<template>two", "onetwo"),
    ("<head><script>var a = '<p>one'", ""),
])
def test_text_of_pages_with_unclosed_elements(page, text):
    assert read_page(page)[1] == text


def test_archive_derivatives(spark):
    page = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Served-By: a\r\n\r\n"
            "<html><head><title>T &amp; x</title><script>var a='<p>'</script></head>"
            "<body><p>caf\xe9 <b>no</b>ir<br>2 &lt; 3</body>").encode("latin-1")
    names = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Date": "2024-01-01T00:00:00Z",
             "WARC-Target-URI": "http://example.org/", "WARC-Payload-Digest": "sha1:ABC"}
    rows = [(names, page), ({"WARC-Type": "request"}, b""), (None, None), ({"WARC-Type": "response"}, None)]
    built = build_derivatives(spark.createDataFrame(rows, "headers map<string,string>, block binary"))
    records = built.collect()
    assert len(records) == 4
    about, text = (next(r for r in records if r["record_type"] == kind and r["refers_to"] == "<urn:uuid:1>")
                   for kind in ("metadata", "conversion"))
    assert text["block"].decode() == "café noir\n2 < 3"
    for line in ("http-header-x-served-by: a", "source-payload-digest: sha1:ABC", "title: T & x"):
        assert line in about["block"].decode().split("\r\n")
    for r in warc_bytes(built).collect():
        head, _, block = bytes(r["record"]).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(block) - 4


def test_contamination_matches_brute_force(spark, sf001):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect():
        words = split.findall(r["text"].translate(fold))
        for i in range(max(1, len(words) - 9)):
            windows[tuple(words[i:i + 10])].add(str(r["item_id"]))
    found = {r["doc_id"]: r for r in contaminated_documents(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        words, hit, items = split.findall(r["text"].translate(fold)), set(), set()
        for i in range(len(words)):
            if own := windows.get(tuple(words[i:i + 10])):
                items |= own
                hit.update(range(i, min(i + 10, len(words))))
        row = found[r["doc_id"]]
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(words), len(hit), len(items))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def test_contamination_of_odd_rows(spark, odd_documents, no_documents, monkeypatch):
    long_item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    items = spark.createDataFrame([(1, long_item), (2, "WORD"), (3, None), (4, "!!"), (5, "")], "item_id int, text string")
    for limit in (2_000_000, 30):  # one automaton, then several that texts pass in turn
        monkeypatch.setattr("riverbend.llm.decontamination.AUTOMATON_CHARS", limit)
        found = {r["doc_id"]: r for r in find_contamination(odd_documents, items).collect()}
        assert found[12]["items"] == ["2"] and found[12]["spans"][0]["words"] == 1
        assert not found[1]["spans"] and found[4]["n_words"] == 0
        text = f"Before, {long_item.upper()}? after it come many words that no item has and that stay as they are."
        cut = remove_contamination(spark.createDataFrame([(1, text), (2, long_item)], "doc_id int, text string"), items)
        assert {r["doc_id"]: r["text"] for r in cut.collect()} == {1: text.replace(long_item.upper(), ""), 2: None}
    assert find_contamination(no_documents, items).count() == 0
    assert find_contamination(odd_documents, items.limit(0)).filter("size(spans) > 0").count() == 0


def test_mixing_reaches_the_weights(spark, odd_documents, no_documents):
    docs = spark.range(12_000).selectExpr("id as doc_id", "if(id % 12 = 0, 'small', if(id % 12 < 4, null, 'large')) as source")
    mixed = mix_sources(docs, weights={"small": 3, "large": 1}).groupBy("source").count()
    counts = {r["source"]: r["count"] for r in mixed.collect()}
    assert set(counts) == {"small", "large"}
    assert abs(counts["small"] - 9000) < 5 * 9000 ** 0.5 and abs(counts["large"] - 3000) < 5 * 3000 ** 0.5
    by_size = {r["source"]: r["count"] for r in mix_sources(docs, temperature=1).groupBy("source").count().collect()}
    assert abs(by_size[None] - 3000) < 5 * 3000 ** 0.5
    first, again = (mix_sources(docs).select("doc_id", "copy").collect() for _ in range(2))
    assert sorted(first) == sorted(again)
    assert mix_sources(odd_documents).columns == [*odd_documents.columns, "copy"]
    assert mix_sources(odd_documents).count() >= 0 and mix_sources(no_documents).count() == 0


def test_pipeline_stages(spark, sf001, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        columns, left = docs.columns, docs
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, sf001).checkpoint()
            assert left.columns == columns
        ids = {r["doc_id"] for r in left.collect()}
        assert ids == ({2, 5, 6, 7, 8, 9, 10, 11, 13, None} if docs is odd_documents else set())


def test_pipeline_result(spark, sf001):
    corpus = corpus_pipeline.run(spark, sf001)
    assert corpus.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert 600 < corpus.count() < 1100
