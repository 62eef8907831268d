"""Token-level text operators: positions and flags, filtering, lemmas, corpus units,
term matrices, co-occurrence, lexicons, token patterns, annotations, document vectors,
analogies and taxonomy similarity.

Token arrays are processed in place with higher-order functions; rows per
token are produced only where a join or count needs them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions import text as tx


def tokenize(df: DataFrame, col: str = "text", key: str = "doc_id", pattern: str = r"\S+") -> DataFrame:
    """One row per token with position and lexical flags (alphabetic, numeric, punctuation)."""
    toks = F.regexp_extract_all(F.coalesce(F.col(col), F.lit("")), F.lit(pattern), 0)
    out = df.select(key, F.posexplode(toks).alias("pos", "token"))
    return out.withColumns({"is_alpha": F.col("token").rlike(r"^\p{L}+$"),
                            "is_num": F.col("token").rlike(r"^\p{N}+([.,]\p{N}+)?$"),
                            "is_punct": F.col("token").rlike(r"^[\p{P}\p{S}]+$")})


def filter_tokens(tokens: Column, stopwords: Sequence[str] = (), min_length: int = 1) -> Column:
    """Drop stop words, punctuation-only and short tokens, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in stopwords]) if stopwords else F.array().cast("array<string>")
    return F.filter(tokens, lambda t: (F.length(t) >= min_length) & ~F.array_contains(stop, t)
                    & ~t.rlike(r"^[\p{P}\p{S}]+$"))


def normalize_tokens(token_rows: DataFrame, lemmas: DataFrame, token: str = "token") -> DataFrame:
    """Replace tokens by their lemma from a ``(token, lemma)`` table; unknown tokens stay."""
    joined = token_rows.join(lemmas.select(F.col("token").alias("__t"), "lemma"),
                             F.col(token) == F.col("__t"), "left")
    return joined.withColumn(token, F.coalesce("lemma", F.col(token))).drop("__t", "lemma")


def reshape_corpus(df: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "sentence",
                   min_tokens: int = 0, max_tokens: int | None = None) -> DataFrame:
    """Documents to sentences or paragraphs (``unit_no``, ``text``), filtered by token count."""
    pieces = tx.sentences(F.col(text)) if unit == "sentence" else F.split(F.col(text), r"\n\s*\n")
    out = df.select(key, F.posexplode(pieces).alias("unit_no", text))
    n = F.size(tx.tokens(F.col(text)))
    cond = n >= min_tokens
    if max_tokens is not None:
        cond = cond & (n <= max_tokens)
    return out.where(cond & (F.trim(F.col(text)) != ""))


def restore_documents(units: DataFrame, key: str = "doc_id", text: str = "text", sep: str = " ") -> DataFrame:
    """Units back to documents in order (each document's units gathered in one task)."""
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("unit_no", text))), lambda s: s[text])
    return units.groupBy(key).agg(F.array_join(ordered, sep).alias(text))


def term_matrix(docs: DataFrame, key: str = "doc_id", tokens: str = "tokens", vocabulary: DataFrame | None = None,
                top: int | None = None) -> DataFrame:
    """Long ``(key, token, n)`` counts over a fixed vocabulary or the ``top`` most frequent tokens."""
    counts = docs.select(key, F.explode(tokens).alias("token")).groupBy(key, "token").agg(
        F.count(F.lit(1)).alias("n"))
    if vocabulary is None and top is not None:
        vocabulary = (counts.groupBy("token").agg(F.sum("n").alias("__f")).orderBy(F.col("__f").desc(), "token")
                      .limit(top).select("token"))
    return counts.join(vocabulary.select("token"), "token", "left_semi") if vocabulary is not None else counts


def cooccurrence(docs: DataFrame, tokens: str = "tokens", window: int = 2) -> DataFrame:
    """Centre and context token pairs within ``window`` positions, with counts.

    Each pair is counted once, in the order of its tokens, and then listed from both ends.
    """
    size = F.size(tokens)
    near = [F.arrays_zip(F.slice(tokens, 1, F.greatest(size - apart, F.lit(0))).alias("a"),
                         F.slice(tokens, 1 + apart, F.greatest(size - apart, F.lit(0))).alias("b"))
            for apart in range(1, window + 1)]
    pairs = docs.select(F.explode(F.array(*near)).alias("p")).select(F.inline("p")).where("a is not null and b is not null")
    counts = (pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("n")))
    one, other = (F.struct(F.col(x).alias("centre"), F.col(y).alias("context")) for x, y in ("ab", "ba"))
    same = F.col("a") == F.col("b")
    ends = F.when(same, F.array(one)).otherwise(F.array(one, other))
    return (counts.select(F.when(same, 2 * F.col("n")).otherwise(F.col("n")).alias("n"), F.inline(ends))
            .select("centre", "context", "n"))


def lexicon_score(docs: DataFrame, lexicon: DataFrame, key: str = "doc_id", tokens: str = "tokens",
                  by: Sequence[str] = ()) -> DataFrame:
    """Counts per dictionary category ``(token, category)``, per document or per ``by`` group."""
    long = docs.select(key, *by, F.explode(tokens).alias("token"))
    hits = long.join(lexicon.select("token", "category"), "token")
    return hits.groupBy(*(by or [key]), "category").agg(F.count(F.lit(1)).alias("n"))


def match_tokens(token_rows: DataFrame, pattern: Sequence[dict], key: str = "doc_id") -> DataFrame:
    """Sequences of token attributes (``{"lower": "new"}``, ``{"is_alpha": True}``, ``{"optional": True, ...}``).

    Returns ``(key, start, end)`` token spans (end exclusive).  Each step
    tests a row of the token table; optional steps may be skipped.  Works on
    the per-document token arrays, so matching does not shuffle.
    """
    grouped = token_rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(
        "pos", "token", "is_alpha", "is_num", "is_punct"))).alias("t"))

    def test(step: dict, s: Column) -> Column:
        cond = F.lit(True)
        for attr, value in step.items():
            if attr == "optional":
                continue
            field = F.lower(s["token"]) if attr == "lower" else s[attr]
            cond = cond & (field == F.lit(value))
        return cond

    # Expand optional steps into the alternative fixed-length patterns.
    alternatives = [[]]
    for step in pattern:
        if step.get("optional"):
            alternatives = alternatives + [alt + [step] for alt in alternatives]
        else:
            alternatives = [alt + [step] for alt in alternatives]
    alternatives = [a for a in alternatives if a]
    spans = []
    for alt in alternatives:
        n = len(alt)
        starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size("t") - n, F.lit(-1))), lambda i: _all(
            [test(step, F.col("t")[i + j]) for j, step in enumerate(alt)]))
        spans.append(F.transform(starts, lambda i: F.struct(i.alias("start"), (i + n).alias("end"))))
    all_spans = F.array_distinct(F.flatten(F.array(*spans)))
    return grouped.where(F.size("t") > 0).select(key, F.inline(all_spans))


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def query_annotations(tokens: DataFrame, key: str = "doc_id") -> dict[str, DataFrame]:
    """Entities per label, modifiers of each head word, and head-child label patterns.

    ``tokens`` has ``key, pos, token, label, head_pos, dep``.  Each edge from a
    head is counted once.
    """
    ents = tokens.where(F.col("label").isNotNull()).groupBy("label", "token").count()
    child = tokens.alias("c")
    head = tokens.alias("h")
    edges = child.join(head, (F.col("c." + key) == F.col("h." + key)) & (F.col("c.head_pos") == F.col("h.pos")))
    modifiers = edges.where(F.col("c.dep").isin("amod", "advmod", "compound")).groupBy(
        F.col("h.token").alias("head"), F.col("c.token").alias("modifier")).count()
    patterns = edges.groupBy(F.col("h.label").alias("head_label"), F.col("c.dep").alias("dep"),
                             F.col("c.label").alias("child_label")).count()
    return {"entities": ents, "modifiers": modifiers, "patterns": patterns}


def embed_documents(token_rows: DataFrame, vectors: DataFrame, key: str = "doc_id") -> DataFrame:
    """A document's vector is the mean of its tokens' vectors (unknown tokens skipped)."""
    joined = token_rows.select(key, "token").join(vectors.select(F.col("word").alias("token"), "vector"), "token")
    per = joined.select(key, F.posexplode("vector").alias("i", "x")).groupBy(key, "i").agg(F.avg("x").alias("m"))
    return per.groupBy(key).agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "m"))),
                                            lambda s: s["m"]).alias("vector"))


def vector_analogy(vectors: DataFrame, positives: Sequence[str], negatives: Sequence[str], k: int = 5) -> DataFrame:
    """Nearest words by cosine to the signed sum of unit vectors, excluding the inputs."""
    from lodestar.functions import vectors as vx
    words = list(positives) + list(negatives)
    signs = vectors.where(F.col("word").isin(*words)).select(
        F.when(F.col("word").isin(*positives), 1.0).otherwise(-1.0).alias("s"),
        vx.unit_vector(F.col("vector")).alias("u"))
    target = signs.select(F.posexplode("u").alias("i", "x"), "s").groupBy("i").agg(
        F.sum(F.col("x") * F.col("s")).alias("v")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("i", "v"))), lambda s: s["v"]).alias("t"))
    cand = vectors.where(~F.col("word").isin(*words)).crossJoin(F.broadcast(target))
    scored = cand.select("word", F.nanvl(vx.cosine_similarity(F.col("vector"), F.col("t")), F.lit(None)).alias("cosine"))
    return scored.orderBy(F.col("cosine").desc_nulls_last(), "word").limit(k)


def taxonomy_similarity(pairs: DataFrame, closure: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Path similarity ``1 / (1 + shortest path)`` and Leacock-Chodorow ``-log(p / 2d)`` per concept pair.

    ``closure`` holds ``(concept, ancestor, depth)`` including a root; a concept
    is its own ancestor at depth 0.  ``d`` is the taxonomy depth.
    """
    concepts = closure.select("concept").distinct()
    selfs = concepts.select("concept", F.col("concept").alias("ancestor"), F.lit(0).alias("depth"))
    full = closure.select("concept", "ancestor", "depth").unionByName(selfs)
    a = full.select(F.col("concept").alias("a"), "ancestor", F.col("depth").alias("da"))
    b = full.select(F.col("concept").alias("b"), "ancestor", F.col("depth").alias("db"))
    common = pairs.join(a, "a").join(b, ["b", "ancestor"])
    best = common.groupBy("a", "b").agg(F.min(F.col("da") + F.col("db")).alias("path"))
    depth = max_depth or closure.agg(F.max("depth")).first()[0] + 1
    return best.select("a", "b", "path", (1 / (1 + F.col("path"))).alias("path_similarity"),
                       (-F.log((F.col("path") + 1) / F.lit(2.0 * depth))).alias("lch_similarity"))


def ngram_counts(docs: DataFrame, n: int, tokens: str = "tokens", min_count: int = 1) -> DataFrame:
    """Counts of n-token phrases (adjacent within a document), as ``phrase`` joined by spaces."""
    arr = F.col(tokens)
    grams = F.transform(F.sequence(F.lit(0), F.size(arr) - n), lambda i: F.array_join(F.slice(arr, i + 1, n), " "))
    long = docs.where(F.size(arr) >= n).select(F.explode(grams).alias("phrase"))
    return long.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
