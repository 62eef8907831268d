"""Credentials left in documents: pattern candidates, then a random forest that drops false positives.

Candidates are values of any length and characters that are assigned to a credential's name on the
same line or stand as the password in a URL, keys in an issuer's format, and unbroken runs of at
least 12 letters, digits and ``+ / _ -`` with a digit in them.
The forest judges it by its length, the changes between kinds of character, how much of it common
words cover, the path it stands in, and the words before and after.  It is trained on labelled
findings.  Where nobody has labelled any, ``provisional_labels`` marks those that are certain: issuer
formats and values assigned to a credential's name, against card numbers, UUIDs, paths and checksums.

Everything runs as Spark SQL expressions and MLlib.  Null and empty texts have no findings.  When
the labelled findings lack one of the two classes, the labels decide alone and the score is null.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root
from lodestar.sources.tables import read_table

#: Characters of context kept on either side.
CONTEXT = 60
#: Different labelled findings of each class that the forest learns from, about, at most.
TRAINING_FINDINGS = 20_000
#: Common neighbouring words that count as the dictionary.
DICTIONARY_WORDS = 300
TREES, DEPTH, SEED = 20, 6, 17
TRAINING_PARTS = 8
REDACTED = "[secret]"

#: Names that credentials are assigned to.
CREDENTIAL_NAMES = r"(?i)(passw(or)?d|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential|auth)"
#: Names of values that look random but are public.
PUBLIC_NAMES = r"(?i)(commit|sha-?\d*|md5|checksum|digest|uuid|guid|revision|build|version|order|isbn|serial)"
#: Key formats of well-known issuers.
ISSUER_KEY = r"(AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"
ISSUER_FORMAT = f"^{ISSUER_KEY}$"
UUID = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"

#: What stands between a credential's name and its value, without the value's opening quote.
ASSIGNMENT = r"\\?[\"']?[ \t]{0,8}[=:]{1,2}>?[ \t]{0,8}"
_ASSIGNED = CREDENTIAL_NAMES + ASSIGNMENT
#: A value without quotes ends before a space, with its closing punctuation left out, or before the next field or tag.
_VALUE_END = r"(?=[.,;:)\]}>\"'`]{0,3}(?:\s|$)|[,}]+[\"']|\\?[\"'][,}]|</)"
#: The password of ``scheme://user:password@host``.
URL_USER = r"://[^\s/:@]{0,100}:"
CANDIDATE = "|".join([
    # The first lookbehind is cheap and spares most places the search for a name.
    r"(?<=[=:>][ \t]{0,8}\\?[\"']?)(?:"
    + "|".join([rf"(?<={_ASSIGNED}{quote})(?!{quote})[^\r\n]+?(?<!\\)(?={quote})" for quote in "\"'"]
               + [rf"(?<={_ASSIGNED}\\?[\"']?)(?![\s\"'\\])\S+?{_VALUE_END}"]) + ")",
    rf"(?<=:)(?<={URL_USER})[^\s/\"<>]+(?=@)",
    rf"(?<![A-Za-z0-9]){ISSUER_KEY}(?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}={0,2}"])
#: Assigned values that hold no credential: empty settings, references and masks.
PLACEHOLDER = r"^((?i:null|none|nil|undefined|true|false)|\$?\{+[\w. ]+\}+|<[A-Za-z_ -]+>|\$[A-Z_]{2,}|\*+)$"
#: Secrets that are no ordinary words or numbers, and so are replaced wherever they stand in their document.
DISTINCTIVE = r"^(?=.*[0-9])(.{12,}|(?=.*[A-Za-z]).{8,})$"

FEATURES = ["n_length", "n_changes", "n_distinct", "n_digits", "n_upper", "n_covered", "n_path", "n_assigned",
            "n_credential", "n_public", "n_plain"]


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, start (in characters), value, before, after."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"),
        F.split("text", CANDIDATE, -1).alias("between"))
    # A credential's name may itself be the candidate before.
    spans = F.transform("values", lambda value, i: F.struct(
        value.alias("value"), F.length(F.get("between", i)).alias("gap"),
        F.right(F.concat_ws("", F.get("values", i - 1), F.get("between", i)), F.lit(CONTEXT)).alias("before"),
        F.left(F.get("between", i + 1), F.lit(CONTEXT)).alias("after")))
    # Each start is the sum of all gaps and values before it, carried along in one pass.
    placed = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda state, span: F.struct(
            (state["at"] + span["gap"] + F.length(span["value"])).alias("at"),
            F.array_append(state["starts"], state["at"] + span["gap"]).alias("starts")))
    return (found.select("doc_id", spans.alias("spans"), placed["starts"].alias("starts"))
            .select("doc_id", F.explode(F.arrays_zip("starts", "spans")).alias("s"))
            .select("doc_id", F.col("s.starts").cast("long").alias("start"), "s.spans.value", "s.spans.before",
                    "s.spans.after"))


def common_words(findings: DataFrame) -> list[str]:
    """The most frequent words of four or more letters around findings."""
    around = F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0))
    counted = findings.select(F.explode(around).alias("word")).groupBy("word").count()
    return [r["word"] for r in counted.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Findings with the forest's numeric features."""
    value, size = F.col("value"), F.length("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))

    def without(pattern: str, lowered: bool = False) -> Column:
        return size - F.length(F.regexp_replace(F.lower(value) if lowered else value, pattern, ""))

    covered = without("|".join(sorted(dictionary, key=lambda w: (-len(w), w))), True) if dictionary else F.lit(0)
    glued = F.concat(F.regexp_extract("before", r"(\S*)$", 1), value, F.regexp_extract("after", r"^(\S*)", 1))
    numbers = {
        "n_length": size, "n_changes": (runs - 1) / size, "n_digits": without("[0-9]") / size,
        "n_distinct": F.size(F.array_distinct(F.split(value, ""))) / size, "n_upper": without("[A-Z]") / size,
        "n_covered": covered / size, "n_path": F.length(glued) - F.length(F.regexp_replace(glued, r"[/\\]", "")),
        "n_assigned": F.col("before").rlike(r"[=:]\s*[\"']?$"),
        "n_credential": F.col("before").rlike(CREDENTIAL_NAMES + r"\W*$"),
        "n_public": F.concat_ws(" ", "before", "after").rlike(r"\b" + PUBLIC_NAMES + r"\b"),
        "n_plain": is_plain()}
    return findings.withColumns({name: number.cast("double") for name, number in numbers.items()})


def is_plain() -> Column:
    """Whether a value is a placeholder, the name before an assignment, or a word with its sentence going on."""
    word = F.col("value").rlike(r"^[A-Za-z]?[a-z]*$") & F.col("before").rlike(r":\s+$")
    name = F.col("value").rlike(CREDENTIAL_NAMES + "=$")
    return F.col("value").rlike(PLACEHOLDER) | name | (word & F.col("after").rlike(r"^,? [a-z]+\b"))


def provisional_labels() -> Column:
    """1 for certain credentials, 0 for certain public values, null where neither is certain."""
    value, before = F.col("value"), F.col("before")
    public = (value.rlike(UUID) | value.rlike(r"^[0-9-]+$") | value.rlike(r"/.*/")
              | before.rlike(r"\b" + PUBLIC_NAMES + r"\W*$"))
    named = before.rlike(CREDENTIAL_NAMES + r"\\?[\"']?\s*[=:]{1,2}>?\s*\\?[\"']?$") | before.rlike(URL_USER + "$")
    secret = value.rlike(ISSUER_FORMAT) | (named & value.rlike(DISTINCTIVE))
    return F.when(is_plain(), 0.0).when(secret, 1.0).when(public & ~named, 0.0)


def judge_findings(findings: DataFrame, labelled: DataFrame) -> DataFrame:
    """Findings with ``score`` (probability of a credential) and ``is_secret``.

    ``labelled`` holds findings with a ``label`` of 1 or 0.
    """
    checkpoint_root(findings.sparkSession)
    # Copies count once: a document copied often would else fill the sample of a class, or leave it empty.
    different = labelled.groupBy("value", "before", "label").agg(F.min("after").alias("after")).checkpoint()
    counts = {r["label"]: r["count"] for r in different.groupBy("label").count().collect() if r["label"] is not None}
    if len(counts) < 2:
        return findings.select("*", F.lit(None).cast("double").alias("score"),
                               F.coalesce(provisional_labels() == 1, F.lit(False)).alias("is_secret"))
    dictionary = common_words(different)
    bucket = F.pmod(F.xxhash64("value", "before"), F.lit(1_000_000))
    share = F.when(F.col("label") == 1, min(1.0, TRAINING_FINDINGS / counts[1.0])).when(
        F.col("label") == 0, min(1.0, TRAINING_FINDINGS / counts[0.0]))
    # The forest draws its samples by place, so the same findings must stand in the same order in every run.
    chosen = (different.where(bucket < share * 1_000_000).repartition(TRAINING_PARTS, "value", "before")
              .sortWithinPartitions("value", "before", "label"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="n_vector")
    forest = RandomForestClassifier(featuresCol="n_vector", labelCol="label", probabilityCol="n_probability",
                                    numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    model = forest.fit(assemble.transform(with_features(chosen, dictionary)))
    judged = model.transform(assemble.transform(with_features(findings, dictionary)))
    score = vector_to_array("n_probability")[1]
    return judged.select(*findings.columns, score.alias("score"), (score >= 0.5).alias("is_secret"))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """One row per candidate: doc_id, start, value, before, after, score, is_secret."""
    checkpoint_root(docs.sparkSession)
    found = candidates(docs).checkpoint()
    return judge_findings(found, found.withColumn("label", provisional_labels()) if labelled is None else labelled)


def redact_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Documents with every value judged a secret replaced by a marker; all rows and columns stay.

    Each is replaced where it was found, and distinctive ones also wherever else they stand in the document.
    """
    distinctive = F.col("value").rlike(DISTINCTIVE) | F.col("value").rlike(ISSUER_FORMAT)
    secrets = (findings.where("is_secret").groupBy(F.col("doc_id").alias("found_in"))
               .agg(F.sort_array(F.collect_set(F.struct("start", F.length("value").alias("size")))).alias("found_at"),
                    F.sort_array(F.collect_set(F.when(distinctive, F.struct(-F.length("value"), "value"))))
                    .alias("found_values")))
    text, zero = F.col("text"), F.lit(0).cast("long")
    # Texts up to each secret, with the marker in its place; then what follows the last one.
    spliced = F.aggregate(
        "found_at", F.struct(zero.alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda state, s: F.struct(
            (s["start"] + s["size"]).alias("at"),
            F.array_append(state["parts"], F.concat(
                F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int")),
                F.lit(REDACTED))).alias("parts")),
        lambda state: F.concat(F.array_join(state["parts"], ""),
                               F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))
    cleaned = F.aggregate("found_values", spliced, lambda text, s: F.replace(text, s["value"], F.lit(REDACTED)))
    return (docs.join(secrets, F.col("doc_id") == F.col("found_in"), "left")
            .withColumn("text", F.when(F.col("found_in").isNull(), F.col("text")).otherwise(cleaned))
            .select(*docs.columns))


def document_secrets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every credential candidate in the documents, with the forest's verdict."""
    return scan_secrets(read_table(spark, tables, "documents")).select(
        "doc_id", "start", F.length("value").cast("long").alias("length"),
        F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")
