import os

import pytest
from pyspark.sql import functions as F

from duckdb_results import assert_same_rows, duck
from riverbend.functions import porter
from riverbend.plans import visits, words

CASES = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.top_words_query, words.TOP_WORDS_SQL),
    (words.split_tokens_drop_trailing, words.SPLIT_TOKENS_DROP_TRAILING_SQL),
    (words.split_tokens_keep_empty, words.SPLIT_TOKENS_KEEP_EMPTY_SQL),
    (words.split_tokens_whitespace, words.SPLIT_TOKENS_WHITESPACE_SQL),
    (visits.potus_visit_records, visits.POTUS_VISIT_RECORDS_SQL),
    (visits.top_visitors_query, visits.TOP_VISITORS_SQL),
    (visits.visits_by_host_query, visits.VISITS_BY_HOST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables), duck(sql, tables))


def _lines(spark, texts):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no int, line string")


def _tokens(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.line_no, []).append((r.pos, r.token))
    return {k: [t for _, t in sorted(v)] for k, v in out.items()}


def test_three_splitters(spark):
    lines = _lines(spark, ["a  b ", " a", "", " ", "x\ty\u00a0z\u2003w"])
    assert _tokens(words.tokens_drop_trailing(lines)) == {
        1: ["a", "", "b"], 2: ["", "a"], 3: [""], 5: ["x\ty\u00a0z\u2003w"]}
    assert _tokens(words.tokens_keep_empty(lines)) == {
        1: ["a", "", "b", ""], 2: ["", "a"], 3: [""], 4: ["", ""], 5: ["x\ty\u00a0z\u2003w"]}
    assert _tokens(words.tokens_whitespace(lines)) == {
        1: ["a", "b"], 2: ["a"], 5: ["x", "y\u00a0z", "w"]}


PORTER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "valenci": "valenc", "digitizer": "digit", "conformabli": "conform",
    "radicalli": "radic", "differentli": "differ", "vileli": "vile", "analogousli": "analog",
    "vietnamization": "vietnam", "predication": "predic", "operator": "oper", "feudalism": "feudal",
    "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous", "formaliti": "formal",
    "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form",
    "formalize": "formal", "electriciti": "electr", "electrical": "electr", "hopeful": "hope",
    "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer",
    "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens",
    "irritant": "irrit", "replacement": "replac", "adjustment": "adjust", "dependent": "depend",
    "adoption": "adopt", "homologou": "homolog", "communism": "commun", "activate": "activ",
    "angulariti": "angular", "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    "running": "run", "generalization": "gener", "analogy": "analog", "is": "is", "as": "as",
    "ponies's": "ponies'", "12.50": "12.50",
}


def test_porter_examples():
    got = {w: porter.stem(w) for w in PORTER_EXAMPLES}
    assert got == PORTER_EXAMPLES


def test_english_terms_examples(spark):
    lines = _lines(spark, ["The dog's ponies are running", "to be or not to be",
                           "Prices rose 12.50 today, don't they?", "東京タワー", None])
    rows = {(r.line_no, r.term): r.occurrences for r in words.english_terms(lines).collect()}
    assert {t for (ln, t) in rows if ln == 1} == {"dog", "poni", "run"}
    assert not [k for k in rows if k[0] == 2]
    assert {t for (ln, t) in rows if ln == 3} == {"price", "rose", "12.50", "todai", "don't"}
    assert {"東", "京", "タ", "ワ"} <= {t for (ln, t) in rows if ln == 4}
    counts = {r.word: r["count"] for r in words.stemmed_word_counts(lines).collect()}
    assert counts["run"] == 1 and "the" not in counts and "" not in counts


def test_stemmed_counts_law(spark, sf001):
    full = {r.word: r["count"] for r in words.stemmed_word_count(spark, sf001).collect()}
    headerless = {r.word: r["count"] for r in words.stemmed_word_count_headerless(spark, sf001).collect()}
    firsts = {r.word: r["count"] for r in words.stemmed_word_counts(
        words.read_table(spark, sf001, "prose_lines").filter("line_no = 1")).collect()}
    for w, c in full.items():
        assert headerless.get(w, 0) + firsts.get(w, 0) == c
    assert all(w == w.lower() for w in full)


def test_approx_distinct_tokens_within_bound(spark, sf001):
    est = {r.file_name: r.distinct_tokens for r in words.distinct_tokens_per_file(spark, sf001).collect()}
    exact = dict(duck("""SELECT file_name, count(DISTINCT t) FROM (SELECT file_name,
        unnest(list_filter(regexp_split_to_array(line, '[\\t\\n\\x0B\\f\\r\\x1C-\\x20]+'), lambda x: x <> '')) t
        FROM prose_lines) GROUP BY 1""", sf001)[1])
    assert set(est) == set(exact)
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.05 * n


def test_approx_top_visitors_bounds(spark, sf001):
    got = {r.name: r.est_count for r in visits.approx_top_visitors_query(spark, sf001).collect()}
    names, rows = duck(f"SELECT name, count(*) FROM ({visits.POTUS_VISIT_RECORDS_SQL}) GROUP BY name", sf001)
    exact = dict(rows)
    n = sum(exact.values())
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, e in got.items():
        assert abs(e - exact[name]) <= 0.001 * n


def test_word_count_file_job(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/a.txt", "w") as fh:
        fh.write("TITLE LINE\nthe cat  the\n \n")
    with open(f"{tmp_dir}/in/b.txt", "w") as fh:
        fh.write("HEADER\nthe dog's dogs\n")
    out = sorted(r.value for r in words.run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out").collect())
    assert out == sorted(["(TITLE,1)", "(LINE,1)", "(the,3)", "(cat,1)", "(,1)", "(HEADER,1)",
                          "(dog's,1)", "(dogs,1)"])
    stemmed = {r.word: r["count"] for r in words.run_stemmed_word_count(
        spark, f"{tmp_dir}/in", f"{tmp_dir}/out2", skip_header=True).collect()}
    assert stemmed == {"cat": 1, "dog": 2}


def test_numbered_lines_across_splits(spark, tmp_dir):
    from riverbend.sources.text import read_numbered_lines
    os.makedirs(f"{tmp_dir}/big")
    expected = {}
    for name, n in [("a.txt", 3000), ("b.txt", 17), ("c.txt", 1)]:
        lines = [f"{name} line {i} " + "x" * (i % 50) for i in range(1, n + 1)]
        expected.update({(name, i + 1): l for i, l in enumerate(lines)})
        with open(f"{tmp_dir}/big/{name}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_numbered_lines(spark, f"{tmp_dir}/big")
        assert df.rdd.getNumPartitions() > 3
        got = {(r.file_name, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expected


def _python_terms(line):
    """Plain-Python English terms of one line, to check the Spark plan against."""
    import regex

    from riverbend.functions.english import STOP_WORDS
    ideo = r"\p{Han}\p{Hiragana}\p{Katakana}"
    word = r"[[\p{L}\p{M}\p{Nd}\p{Pc}]--[" + ideo + r"]]"
    join = r"(?:(?<=\p{L})['’.:](?=\p{L})|(?<=\p{Nd})['’.,;](?=\p{Nd}))"
    pattern = regex.compile(r"[" + ideo + r"]|" + word + r"+(?:" + join + word + r"+)*", regex.V1)
    out = []
    for w in pattern.findall(line or ""):
        if not regex.search(r"[\p{L}\p{N}]", w):
            continue
        w = regex.sub(r"['’][sS]\Z", "", w).lower()
        if w and w not in STOP_WORDS:
            out.append(porter.stem(w))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_english_terms_match_plain_python(spark, request, which):
    from collections import Counter
    sf001 = request.getfixturevalue(which)
    lines = words.read_table(spark, sf001, "prose_lines").collect()
    expected = {}
    for r in lines:
        for term, n in Counter(_python_terms(r.line)).items():
            expected[(r.file_name, r.line_no, term)] = n
    got = {(r.file_name, r.line_no, r.term): r.occurrences
           for r in words.english_terms_query(spark, sf001).collect()}
    assert got == expected
    totals = Counter()
    for (_, _, term), n in expected.items():
        totals[term] += n
    assert {r.word: r["count"] for r in words.stemmed_word_count(spark, sf001).collect()} == dict(totals)


def test_top_visitors_job_prints_report(spark, tmp_dir, capsys):
    os.makedirs(f"{tmp_dir}/visits")
    # made-up visitor records for this test
    filler = ",".join(["x"] * 17)
    lines = ["NAME_LAST,NAME_FIRST," + filler + ",HOST,HOST_FIRST",
             "DOE,JANE," + filler + ",POTUS,WH", "DOE,JANE," + filler + ",VPOTUS,WH",
             "ROE,RICH," + filler + ",POTUS,", "POE,ED," + filler + ",potus,WH", "SHORT,LINE"]
    with open(f"{tmp_dir}/visits/v.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = visits.run_top_visitors(spark, f"{tmp_dir}/visits").collect()
    assert [(r.rank, r.name, r["count"]) for r in rows] == [(1, "DOE, JANE", 2)]
    assert capsys.readouterr().out.splitlines()[-1] == "DOE, JANE".ljust(35) + "2"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_visits_by_month_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(visits.visits_by_month_query(spark, tables), duck(visits.VISITS_BY_MONTH_SQL, tables))


def test_word_boundaries_inside_words(spark):
    """Joiners, accents, soft hyphens and letter numerals don't split a word."""
    from riverbend.functions.english import segment_words
    texts = ["col\u00b7lecci\u00f3", "l\u2018eau", "cafe\u0301's", "co\u00adoperate", "\u2177"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", segment_words("t").alias("w")).collect()
    assert {r.t: r.w for r in rows} == {t: [t] for t in texts}
