"""One small case for each remaining general operator."""

import datetime as dt
import json

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lodestar.functions import dates as fd
from lodestar.functions import strings as fs
from lodestar.operators import aggregate as ag
from lodestar.operators import columns as co
from lodestar.operators import features as fe
from lodestar.operators import joins as jn
from lodestar.operators import learning as le
from lodestar.operators import reshape as rs
from lodestar.operators import sampling as sa
from lodestar.operators import sets as se
from lodestar.operators import stats as st
from lodestar.operators import text_ops as to
from lodestar.operators import udf
from lodestar.operators import window as wn
from lodestar.sources import files
from tests.oracle import rows_of


def test_reshape_helpers(spark):
    df = spark.createDataFrame([(1, {"a": 1, "b": 2}, [1, 2], ["x", "y"])],
                               "id int, m map<string,int>, xs array<int>, ys array<string>")
    assert sorted(rows_of(rs.expand_map(df, "m").select("key", "value"))) == [("a", 1), ("b", 2)]
    assert rs.expand_map(df, "m", ["a", "z"]).select("a", "z").first() == (1, 0)
    assert sorted(rows_of(rs.zip_arrays(df, ["xs", "ys"], ["id"]))) == [(1, 1, "x"), (1, 2, "y")]
    wide = spark.createDataFrame([(1, 2.0, 3.0)], "id int, a double, b double")
    assert sorted(rows_of(rs.unpivot(wide, ["id"], ["a", "b"]))) == [(1, "a", 2.0), (1, "b", 3.0)]
    nested = spark.createDataFrame([(1, (2, (3,)))], "id int, s struct<x:int, t:struct<y:int>>")
    assert rs.flatten_structs(nested, depth=2).columns == ["id", "s_x", "s_t_y"]
    flags = spark.createDataFrame([(True, False, True)], "`p.a` boolean, `p.b` boolean, `q.c` boolean")
    got = {(r["family"], r["member"]): r["share"] for r in rs.count_flag_groups(flags, ["p", "q"]).collect()}
    assert got == {("p", "a"): 1.0, ("q", "c"): 1.0}
    rec = spark.createDataFrame([(7, [(1, [(5.0,)])])], "day int, ex array<struct<n:int, sets:array<struct<w:double>>>>")
    assert rows_of(rs.normalize_records(rec, ["ex", "sets"], ["day"])) == [(7, 5.0)]
    items = spark.createDataFrame([("a; b;c",)], "s string")
    assert [r["s"] for r in rs.explode_delimited(items, "s", ";").collect()] == ["a", "b", "c"]


def test_string_and_time_functions(spark):
    df = spark.createDataFrame([("  Hello World  ", "2024-03-05 10:00:00", "abc123")], "s string, t string, c string")
    r = df.select(fs.string_op(F.col("s"), "trim").alias("a"), fs.string_op(F.col("s"), "substring", 0, 4).alias("b"),
                  fs.regex_extract(F.col("c"), r"(\d+)", 1).alias("d"),
                  fs.regex_replace(F.col("c"), r"^\d+$", "n/a", negate=True).alias("e"),
                  fs.regex_classify(F.col("c"), [(r"\d+", "num"), (r"[a-z]+\d+", "mixed")]).alias("f"),
                  fs.between_anchors(F.lit("x <b>bold</b> y"), "<b>", "</b>").alias("g"),
                  fs.parse_time(F.col("t"), ["yyyy/MM/dd", "yyyy-MM-dd HH:mm:ss"]).alias("h"),
                  fs.math_op(F.lit(2.5), "round_even").alias("i"), fs.math_op(F.lit(0.0), "logistic", 25).alias("j"),
                  fs.fp_to_quarter(F.lit("FY")).alias("k")).first()
    assert r["a"] == "Hello World" and r["b"] == "  He" and r["d"] == "123" and r["e"] == "n/a"
    assert r["f"] == "mixed" and r["g"] == "bold" and str(r["h"]).startswith("2024-03-05 10:00")
    assert r["i"] == 2.0 and r["j"] == 0.5 and r["k"] == 4
    fp = spark.createDataFrame([(dt.date(2024, 2, 10),)], "d date").select(
        *[v.alias(k) for k, v in fs.fiscal_period(F.col("d"), 6).items()]).first()
    assert fp["fiscal_year"] == 2024 and fp["fiscal_quarter"] == 3 and str(fp["period_start"]) == "2024-01-01"
    z = spark.createDataFrame([(dt.datetime(2024, 1, 1, 12),)], "t timestamp_ntz").select(
        fs.convert_zone(F.col("t"), "UTC", "America/New_York")).first()[0]
    assert z.hour == 7
    parts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 12),)], "t timestamp_ntz").select(
        *[v.alias(k) for k, v in fd.calendar_parts(F.col("t")).items()]).first()
    assert parts["weekday"] == 0 and parts["day_name"] == "Monday" and parts["hour"] == 12


def test_xml_functions(spark):
    doc = '<films><genre category="Action"><movie title="A"><year>1999</year></movie></genre>' \
          '<movie title="B"><year>2001</year></movie></films>'
    df = spark.createDataFrame([(doc,)], "x string")
    assert df.select(fs.xml_select(F.col("x"), "//movie/@title")).first()[0] == ["A", "B"]


def test_aggregate_helpers(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/events.parquet")
    q = ag.group_quantiles(ev, ["event_type"], "value", [0.5]).collect()
    assert len(q) == 5 and all(r["q50"] is not None for r in q)
    assert ag.value_counts(ev, ["event_type"]).first()["count"] >= ev.count() / 5
    box = ag.box_summary(ev, "value", ["event_type"]).collect()
    assert all(r["whisker_low"] >= r["q1"] - 1.5 * (r["q3"] - r["q1"]) for r in box)
    hourly = ag.resample(ev, "ts", "1 hour", ["event_type"], {"value": ["sum"]})
    assert abs(hourly.agg(F.sum("sum_value")).first()[0] - ev.agg(F.sum("value")).first()[0]) < 1e-6
    ct = ag.crosstab(ev, "event_type", "user_id", normalize="index").first()
    assert abs(sum(v for k, v in ct.asDict().items() if k != "event_type") - 1) < 1e-9
    share = ag.with_group_stat(ev, "value", ["event_type"]).groupBy("event_type").agg(F.sum("value_share")).collect()
    assert all(abs(r[1] - 1) < 1e-9 for r in share)
    coll = ag.group_collect(ev.where("user_id = 1"), ["user_id"], "event_type", order="ts", sep=",").first()
    assert coll["event_type"].count(",") == ev.where("user_id = 1").count() - 1
    assert ag.count_distinct(ev, [], ["user_id"]).first()[0] == 150


def test_window_helpers(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 12.0), ("a", 3, 17.0), ("b", 1, 5.0)], "g string, t int, v double")
    lag = {(r["g"], r["t"]): r["v_diff"] for r in wn.lag_diff(df, "v", ["g"], ["t"]).collect()}
    assert lag == {("a", 1): None, ("a", 2): 2.0, ("a", 3): 5.0, ("b", 1): None}
    fl = wn.first_last(df, "v", ["g"], "t").where("g = 'a'").first()
    assert fl["first_v"] == 10.0 and fl["span_v"] == 7.0
    run = {(r["g"], r["t"]): r["running_v"] for r in wn.running_total(df, "v", ["g"], ["t"]).collect()}
    assert run[("a", 3)] == 39.0
    roll = {(r["g"], r["t"]): r["rolling_v"] for r in wn.rolling_mean(df, "v", ["g"], ["t"], 3).collect()}
    assert roll[("a", 2)] == 13.0 and roll[("a", 1)] is None


def test_sampling_helpers(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert sa.sample_rows(docs, "doc_id", n=17).count() == 17
    frac = sa.sample_rows(docs, "doc_id", fraction=0.3).count()
    assert 200 < frac < 400
    boot = sa.sample_rows(docs, "doc_id", fraction=1.0, replace=True)
    assert 850 < boot.count() < 1150
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    under = sa.balance_classes(labels.where("quality is not null"), "doc_id", "quality", "under")
    counts = [r["count"] for r in under.groupBy("quality").count().collect()]
    assert len(set(counts)) == 1
    over = sa.balance_classes(labels.where("quality is not null"), "doc_id", "quality", "over")
    sizes = [r["count"] for r in over.groupBy("quality").count().collect()]
    assert max(sizes) / min(sizes) < 1.2
    pinned = docs.where("doc_id % 10 = 0").select("doc_id")
    split = sa.split_with_pinned(docs, "doc_id", pinned, 0.5)
    assert split.where("pinned and split = 'test'").count() == 0
    train_share = split.where("split = 'train'").count() / docs.count()
    assert 0.4 < train_share < 0.6
    top = sa.top_k(docs, [F.col("n_chars").desc(), F.col("doc_id")], 3).collect()
    assert len(top) == 3 and top[0]["n_chars"] >= top[-1]["n_chars"]
    assert sa.sort_rows(docs, [("lang", True), ("doc_id", False)]).first()["lang"] is not None


def test_join_and_set_helpers(spark):
    a = spark.createDataFrame([(1, 10.0), (2, 20.0)], "k int, v double")
    b = spark.createDataFrame([(2, 1.0), (3, 2.0)], "k int, v double")
    assert sorted(rows_of(jn.align(a, b, "k", "-"))) == [(1, None), (2, 19.0), (3, None)]
    assert jn.join_full([a, b, a.withColumnRenamed("v", "w")], ["k"]).count() == 3
    th = jn.join_theta(a, b, [], F.col("l.v") > F.col("r.v") * 15)
    assert rows_of(th.select("l.k", "r.k")) == [(2, 2)]
    assert rows_of(jn.join_semi(a, b, ["k"])) == [(2, 20.0)] and rows_of(jn.join_anti(a, b, ["k"])) == [(1, 10.0)]
    assert se.union_all([a, b.withColumn("extra", F.lit(1))]).count() == 4
    assert sorted(rows_of(se.intersect_rows(a.select("k"), b.select("k")))) == [(2,)]
    assert se.except_rows(a.select("k"), b.select("k")).count() == 1
    assert se.union_distinct(a.select("k"), b.select("k")).count() == 3


def test_columns_helpers(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("b", float("nan"), "x"), (None, 3.0, "y")], "c string, x double, s string")
    assert co.project(df, drop=["s"], rename={"x": "value"}).columns == ["c", "value"]
    # NaN counts as missing, like null.
    assert co.drop_missing(df, "any").count() == 0 and co.drop_missing(df, "all").count() == 3
    assert co.drop_missing(df, "any", subset=["c"]).count() == 2
    filled = co.fill_missing(df, {"x": 0.0, "s": "?"}).collect()
    assert [r["x"] for r in filled] == [1.0, 0.0, 3.0] and filled[0]["s"] == "?"
    rec = co.recode(df, "c", {"a": "A"}, "null").collect()
    assert [r["c"] for r in rec] == ["A", None, None]
    lv = co.set_levels(df, "c", ["b", "a"]).collect()
    assert [r["c_level"] for r in lv] == [1, 0, None]
    aw = co.assign_where(df, "t", [("x > 2", "big"), (F.col("x") > 0, "small")], "none").collect()
    assert [r["t"] for r in aw] == ["small", "big", "big"]
    band = co.flag_thresholds(df, {"x": [(2.0, "low"), (10.0, "mid")]}).collect()
    assert band[0]["x_band"] == "low" and band[2]["x_band"] == "mid"
    typed = co.coerce(spark.createDataFrame([("12", "2024-01-02")], "a string, d string"), {"a": "int", "d": "date"},
                      {"d": "yyyy-MM-dd"}).first()
    assert typed["a"] == 12 and str(typed["d"]) == "2024-01-02"
    bins = co.bin_values(spark.createDataFrame([(float(i),) for i in range(10)], "x double"), "x", 3).collect()
    assert [r["x_bin"] for r in bins] == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]
    assert co.derive(df, {"y": "x * 2"}).where("y = 6").count() == 1


def test_udf_helpers(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, 5.0)], "k int, v double")
    doubled = udf.map_rows(df, lambda s: s * 2, ["v"], "double", "w")
    assert sorted(r["w"] for r in doubled.collect()) == [4.0, 6.0, 10.0]
    many = udf.flat_map_rows(df, lambda pdf: pdf.loc[pdf.index.repeat(2)], "k int, v double")
    assert many.count() == 6
    per = udf.map_groups(df, ["k"], lambda pdf: pd.DataFrame({"k": [pdf.k.iloc[0]], "n": [len(pdf)]}), "k int, n long")
    assert sorted(rows_of(per)) == [(1, 2), (2, 1)]
    batched = udf.map_batches(df, lambda pdf, st: pdf.assign(v=pdf.v + st), "k int, v double", setup=lambda: 1.0)
    assert sorted(r["v"] for r in batched.collect()) == [3.0, 4.0, 6.0]
    piped = udf.pipeline(df, [lambda d: d.where("v > 2"), None, lambda d: d.withColumn("z", F.lit(1))])
    assert piped.count() == 2 and "z" in piped.columns


def test_features_and_models(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(int(y), float(rng.normal(3 * y)), float(rng.normal()), 1.0) for y in rng.integers(0, 2, 400)]
    df = spark.createDataFrame(rows, "label int, a double, b double, const double")
    assembled = fe.assemble_features(df, ["a", "b", "const"])
    assert fe.select_by_variance(assembled).first()["selected"].size == 2
    via_formula = fe.assemble_features(df, formula="label ~ a + b")
    assert via_formula.first()["features"].size == 2
    glm = st.fit_logit_glm(df, "label ~ a + b").collect()
    assert {r["term"] for r in glm} == {"intercept", "a", "b"}
    assert [r for r in glm if r["term"] == "a"][0]["estimate"] > 1
    data = assembled.withColumn("label", F.col("label").cast("double")).withColumn("id", F.monotonically_increasing_id())
    counts = fe.assemble_features(df.select(F.col("label").cast("double").alias("label"),
                                            F.abs("a").alias("a"), F.abs("b").alias("b")), ["a", "b"])
    nb = le.fit_naive_bayes(counts)
    assert nb.transform(counts).where("prediction = label").count() / counts.count() > 0.6
    mlp = le.fit_mlp(data, [3, 4, 2])
    assert mlp.transform(data).where("prediction = label").count() / data.count() > 0.8
    data = data.withColumn("fold", le.fold_column(F.col("id"), 3))
    from pyspark.ml.classification import LogisticRegression
    scores = le.cross_validate(data, LogisticRegression(), 3, lambda p: p.where("prediction = label").count() / p.count())
    assert len(scores) == 3 and min(scores) > 0.8
    bagged = le.fit_bagged(data, LogisticRegression(maxIter=20), 3, key="id")
    assert len(bagged) == 3
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"),
                            LogisticRegression()]).fit(df.withColumn("label", F.col("label").cast("double")))
    path = str(tmp_path / "model")
    le.save_pipeline(pipe, path)
    scored = le.score_table(path, df.withColumn("id", F.monotonically_increasing_id()), "id")
    assert scored.columns == ["id", "prediction", "probability"] and scored.count() == 400


def test_pca_and_channels(spark, sf001):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet").select(
        F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    out, explained = fe.fit_pca(emb, "v", variance=0.5)
    assert sum(explained) >= 0.5 and len(out.first()["pc"]) == len(explained)
    img = spark.createDataFrame([([1.0, 3.0, 10.0, 30.0],), ([3.0, 1.0, 30.0, 10.0],)], "v array<double>")
    normed = fe.normalize_channels(img, "v", 2).collect()
    assert all(abs(x) == 1.0 for r in normed for x in r["v"])


def test_text_helpers(spark):
    docs = spark.createDataFrame([(1, ["good", "bad", "good"]), (2, ["bad"])], "doc_id long, tokens array<string>")
    lex = spark.createDataFrame([("good", "positive"), ("bad", "negative")], "token string, category string")
    got = {(r["doc_id"], r["category"]): r["n"] for r in to.lexicon_score(docs, lex).collect()}
    assert got == {(1, "positive"): 2, (1, "negative"): 1, (2, "negative"): 1}
    tm = to.term_matrix(docs, top=1).collect()
    assert {r["token"] for r in tm} == {"bad"} or {r["token"] for r in tm} == {"good"}
    units = to.reshape_corpus(spark.createDataFrame([(1, "A b. C d.")], "doc_id long, text string"))
    assert to.restore_documents(units).first()["text"] == "A b. C d."
    vecs = spark.createDataFrame([("king", [1.0, 1.0]), ("man", [1.0, 0.0]), ("woman", [0.0, 1.0]), ("queen", [0.1, 1.0]),
                                  ("apple", [-1.0, -1.0])], "word string, vector array<double>")
    assert to.vector_analogy(vecs, ["king", "woman"], ["man"], 1).first()["word"] == "queen"
    rows = spark.createDataFrame([(1, "king"), (1, "man"), (1, "zzz")], "doc_id long, token string")
    assert to.embed_documents(rows, vecs).first()["vector"] == [1.0, 0.5]
    ann = spark.createDataFrame([(1, 0, "big", None, 1, "amod"), (1, 1, "Acme", "ORG", None, "ROOT")],
                                "doc_id long, pos int, token string, label string, head_pos int, dep string")
    q = to.query_annotations(ann)
    assert rows_of(q["modifiers"]) == [("Acme", "big", 1)] and rows_of(q["entities"]) == [("ORG", "Acme", 1)]


def test_readers_and_writers(spark, tmp_path):
    (tmp_path / "names").write_text("age: continuous.\nname: text.\n")
    (tmp_path / "data.csv").write_text("41, ann\n72, bob\n")
    got = files.read_with_definition(spark, str(tmp_path / "data.csv"), str(tmp_path / "names"))
    assert rows_of(got) == [(41.0, "ann"), (72.0, "bob")]
    (tmp_path / "vec.txt").write_text("1,0.5 1.5\n0,2 3\n")
    assert rows_of(files.read_labeled_vectors(spark, str(tmp_path / "vec.txt")))[0] == (1.0, [0.5, 1.5])
    (tmp_path / "d.json").write_text(json.dumps({"a": 1, "b": {"c": [1, 2]}}) + "\n")
    assert files.read_json(spark, str(tmp_path / "d.json")).first()["b"]["c"] == [1, 2]
    tree = tmp_path / "tree" / "sub"
    tree.mkdir(parents=True)
    (tree / "m1.txt").write_text("l1\nl2\nl3\n")
    whole = files.read_whole_files(spark, str(tmp_path / "tree"), head_lines=2).first()
    assert whole["content"] == "l1\nl2" and whole["path"].endswith("m1.txt")
    assert files.generate_range(spark, 0, 5).count() == 5
    assert files.generate_range(spark, "2024-01-01 00:00:00", "2024-01-01 03:00:00", "1 hour").count() == 3
    v = spark.createDataFrame([(1, "x")], "k int, s string")
    assert files.sql(spark, "SELECT k + :n AS k FROM t", {"t": v}, {"n": 1}).first()["k"] == 2
    files.write_documents(v, str(tmp_path / "xml"), fmt="xml")
    assert spark.read.format("xml").option("rowTag", "row").load(str(tmp_path / "xml")).count() == 1
    files.write_documents(v, str(tmp_path / "json"))
    assert spark.read.json(str(tmp_path / "json")).count() == 1


def test_two_way_and_dispersion(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 2.0), ("b", 2.0)], "g string, x double")
    got = {r["g"]: r for r in st.dispersion(df, "x", ["g"]).collect()}
    assert got["a"]["variance"] == 1.0 and got["b"]["ratio"] == 0.0


def test_histogram_groups_and_ngrams(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    h = ag.histogram(trips, "fare_amount", 10, by=["payment_type"])
    totals = h.groupBy("payment_type").agg(F.sum("count").alias("c"), F.max("cumulative_share").alias("s")).collect()
    counts = {r["payment_type"]: r["count"] for r in trips.where("fare_amount is not null").groupBy("payment_type").count().collect()}
    assert all(r["c"] == counts[r["payment_type"]] and abs(r["s"] - 1) < 1e-9 for r in totals)
    docs = spark.createDataFrame([(1, ["a", "b", "c", "a", "b", "c"])], "doc_id long, tokens array<string>")
    got = {r["phrase"]: r["n"] for r in to.ngram_counts(docs, 3).collect()}
    assert got == {"a b c": 2, "b c a": 1, "c a b": 1}


def test_bucketed_lag_matches_plain_lag(spark):
    rng = np.random.default_rng(9)
    # Made-up keyed dates: one hot key over ten years and a few small ones, with ties.
    rows = [("hot", dt.date(2015, 1, 1) + dt.timedelta(days=int(d)), float(rng.integers(0, 3)))
            for d in rng.integers(0, 3650, 400)]
    rows += [(k, dt.date(2020, 1, 1) + dt.timedelta(days=int(d)), 1.0) for k in "abc" for d in rng.integers(0, 900, 5)]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    got = wn.bucketed_lag(df, ["k"], ["d", "v"], "d", F.year("d")).collect()
    expected = {}
    for k in {r[0] for r in rows}:
        seq = sorted((d, v) for kk, d, v in rows if kk == k)
        for i, (d, v) in enumerate(seq):
            expected.setdefault((k, d, v), []).append(seq[i - 1][0] if i else None)
    actual = {}
    for r in got:
        actual.setdefault((r["k"], r["d"], r["v"]), []).append(r["prev"])
    assert {k: sorted(v, key=str) for k, v in actual.items()} == {k: sorted(v, key=str) for k, v in expected.items()}


def test_index_labels_by_first_appearance(spark):
    rows = [("b", 3), ("a", 5), ("c", 3), ("b", 9), ("d", 1), ("a", 2)]
    df = spark.createDataFrame(rows, "label string, t int")
    got = {r["label"]: int(r["label_index"]) for r in fe.index_labels(df, "label", "first", first_seen="t").collect()}
    assert got == {"d": 0, "a": 1, "b": 2, "c": 3}


def test_replay_with_a_hot_account_over_many_blocks(spark):
    from lodestar.operators.state_machine import ACCOUNT_MACHINE, replay
    rng = np.random.default_rng(11)
    kinds = ["open", "deposit", "withdraw", "hold", "release", "close", "reopen", "bogus"]
    # Made-up events: account 1 holds most of them, spread over many sequence blocks.
    rows = [(1 if rng.random() < 0.7 else int(rng.integers(2, 6)), int(s), kinds[int(rng.integers(0, 8))],
             float(rng.integers(1, 50))) for s in rng.permutation(3000)]
    df = spark.createDataFrame(rows, "account long, seq long, event string, amount double")
    final, rejects = replay(df, ACCOUNT_MACHINE, key="account", seq="seq", event="event", amount="amount",
                            block_width=64)
    expected = {}
    for acct in {r[0] for r in rows}:
        state, bal, bad, n = "none", 0.0, 0, 0
        for _, s, ev, amt in sorted((r for r in rows if r[0] == acct), key=lambda r: (r[1], r[2], r[3])):
            n += 1
            nxt = ACCOUNT_MACHINE.transitions.get(state, {}).get(ev)
            if nxt is None:
                bad += 1
                continue
            bal += ACCOUNT_MACHINE.effects.get(ev, 0.0) * amt
            state = nxt
        expected[acct] = (state, round(bal, 6), n, bad)
    got = {r["key"]: (r["state"], round(r["balance"], 6), r["events"], r["invalid"]) for r in final.collect()}
    assert got == expected
    assert rejects.count() == sum(v[3] for v in expected.values())


def test_spread_only_widens_small_scans(spark):
    from lodestar.session import spread
    wide = spark.range(0, 1000, numPartitions=32)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    widened = spread(narrow)
    assert widened.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert widened.count() == 1000
