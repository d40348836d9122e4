"""Secret scanning: candidate strings, judged by a random forest that removes false positives.

Candidates are long strings with digits, all values assigned to a credential's
name, passwords in URLs and keys with a known prefix. Features describe the string
(length, changes between letter, digit and symbol runs, variety of
characters, share covered by dictionary words), the path it was found under
and the words beside it. The forest learns from labelled findings. All steps
are DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillpulse.llm.example_findings import example_findings
from tillpulse.session import cut_lineage
from tillpulse.sources.tables import load_table

_CREDENTIAL = r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|auth(?!ors?\b)|credential|private|bearer)"
CREDENTIAL_WORDS = _CREDENTIAL
#: A credential's name up to the end of a word, as in DB_PASSWORD, secretKey or tokens.
_NAME = _CREDENTIAL + r"(?:s|[A-Z0-9_.-][\w.-]*+)?"
#: Up to the password of user:password@host, and the password.
_IN_URL = r"(://[^\s/@:]*+:)([^\s/\"'<>]+)(?=@)"
#: name=, name: or <name>, and what follows: the quoted string, or all up to a space, a closing tag or the next name=.
#: Text behind a closing tag is not assigned to its name.
_ASSIGNED = ("(" + _NAME + r"[\"']?\s*+(?::=|=>|[:=]|>(?<!</[\w.:-]{1,200}>))\s*+[\"']?)"
             r"((?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')"
             r"|(?![\"':=>])(?:(?!</|[;&,][\w -]{1,30}=|[\"'](?:[\s,;:)\]}<>]|$))\S)+(?<![,;.)\]}\"']))")
KEY_PREFIX = r"(?:A[KS]IA|AIza|gh[opusr]_|github_pat_|glpat-|xox[abeoprs]-|[srp]k_(?:live|test)_|sk-|npm_|pypi-|hf_|SG\.|eyJ)"
_KEY = (r"(?<![A-Za-z0-9])" + KEY_PREFIX + r"[A-Za-z0-9._/+=-]{7,}[A-Za-z0-9_/+=-]"
        r"|(?<=[Bb]earer\s)[A-Za-z0-9._~/+=-]{15,}[A-Za-z0-9_~/+=-]")
#: A run of 16 or more characters of keys and encodings that holds a digit and does not start with name=.
_LONG = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Za-z0-9+/_=-]{16})"
         r"(?![A-Za-z0-9+/_-]*?" + _NAME + r"=[^=\s])[A-Za-z0-9+/_=-]+")
#: What leads to a candidate is in groups 1 and 3, the candidate itself in 2, 4 and 5.
CANDIDATE = f"{_IN_URL}|{_ASSIGNED}|({_KEY}|{_LONG})"
HARMLESS_WORDS = r"(?i)\b(sha\d*|md5|commit|checksum|digest|uuid|guid|card|order|invoice|phone|isbn|version|hash|example)\b"
TEST_PATHS = r"(?i)(test|example|sample|fixture|mock|docs?)([/._-]|$)"
CONFIG_PATHS = r"(?i)(\.env|\.pem|\.key|\.ya?ml|\.json|\.toml|\.ini|\.cfg|\.conf|\.properties)$"
FEATURES = ["length", "changes", "variety", "digits", "covered", "credential_word", "harmless_word", "assigned",
            "test_path", "config_path"]
REPLACEMENT = "[secret removed]"
_OPEN, _CLOSE = "\x01", "\x02"


def candidates(docs: DataFrame) -> DataFrame:
    """``(doc_id, path, start, value, before, after)``: every candidate of ``docs (doc_id, path, text)``.

    ``start`` counts characters from 0; ``before`` and ``after`` are up to 60 characters beside the candidate.
    """
    text = F.translate("text", _OPEN + _CLOSE, "  ")
    marked = F.regexp_replace(text, CANDIDATE, f"$1$3{_OPEN}$2$4$5{_CLOSE}")
    parts = docs.where(text.rlike(CANDIDATE)).select("doc_id", "path", F.split(marked, _OPEN).alias("parts"))

    def describe(i: Column) -> Column:
        part, previous = F.get("parts", i), F.get("parts", i - 1)
        value = F.substring_index(part, _CLOSE, 1)
        return F.struct(
            i.alias("nth"), value.alias("value"), F.right(F.replace(previous, F.lit(_CLOSE), F.lit("")), F.lit(60)).alias("before"),
            F.substring(part, F.length(value) + 2, F.lit(60)).alias("after"),
            (F.length(previous) - F.when(i > 1, 1).otherwise(0)).alias("gap"))

    found = parts.select("doc_id", "path", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("parts") - 1), describe)).alias("c")).select("doc_id", "path", "c.*")
    # A candidate starts after everything between the markers before it.
    so_far = Window.partitionBy("doc_id").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return found.withColumn("start", F.sum("gap").over(so_far)).drop("gap", "nth")


def dictionary(docs: DataFrame, least_share: float = 1e-3) -> DataFrame:
    """``(word)``: lower-case words of three or more letters in ``least_share`` of the distinct texts, and in two at least.

    Candidates are taken out of the texts first. So neither copies of a text
    nor the size of the table turn parts of random strings into words.
    """
    texts = docs.where("text is not null").select(F.regexp_replace("text", CANDIDATE, "$1$3 ").alias("text")).distinct()
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda word: F.length(word) >= 3)
    # The empty word stands in every text, so its count is the number of texts.
    counts = cut_lineage(texts.select(F.explode(F.concat(F.array(F.lit("")), words)).alias("word")).groupBy("word").count())
    total = counts.where("word = ''").first()
    least = max(2.0, least_share * (total["count"] if total else 0))
    return counts.where((F.col("word") != "") & (F.col("count") >= least)).select("word")


def with_features(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` to candidates; ``words`` is the dictionary."""
    value = F.col("value")
    runs = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0"), "[^aA0]+", "-")
    letters = found.select("value").distinct().select(
        "value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"[a-z]{3,}"), F.lit(0))).alias("word"))
    covered = letters.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("known"))
    path = F.coalesce("path", F.lit(""))
    near = F.concat(F.right("before", F.lit(40)), F.lit(" "), F.left("after", F.lit(20)))
    return found.join(covered, "value", "left").select(
        *found.columns,
        F.length(value).cast("double").alias("length"),
        (F.length(runs) - 1).cast("double").alias("changes"),
        (F.size(F.array_distinct(F.split(value, ""))) / F.length(value)).alias("variety"),
        (F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value)).alias("digits"),
        (F.coalesce("known", F.lit(0)) / F.length(value)).alias("covered"),
        (F.right("before", F.lit(40)).rlike(CREDENTIAL_WORDS) | value.rlike("^" + KEY_PREFIX)
         | (F.col("before").endswith(":") & F.col("after").startswith("@"))).cast("double").alias("credential_word"),
        near.rlike(HARMLESS_WORDS).cast("double").alias("harmless_word"),
        F.col("before").rlike(r"[:=]\s*[\"']?$").cast("double").alias("assigned"),
        path.rlike(TEST_PATHS).cast("double").alias("test_path"),
        path.rlike(CONFIG_PATHS).cast("double").alias("config_path"))


def example_labels(spark: SparkSession, words: DataFrame) -> DataFrame:
    """The made-up labelled findings with their ``FEATURES``; ``words`` is the dictionary."""
    examples = example_findings(spark)
    return with_features(candidates(examples), words).join(examples.select("doc_id", "label"), "doc_id")


def judge(found: DataFrame, labelled: DataFrame, most_labelled: int = 50_000, trees: int = 30) -> DataFrame:
    """Add ``probability`` of being a secret to ``found``, learnt from ``labelled``.

    Both have the ``FEATURES``; ``labelled`` also has ``value`` and ``label`` (1 secret, 0
    false positive; null is left out). At most ``most_labelled`` different labelled rows,
    chosen by hash, train the forest. If they hold only one label, that is the
    probability of all; if there are none, it is 0.5.
    """
    sample = cut_lineage(labelled.where("label is not null").select("label", "value", *FEATURES).distinct()
                         .orderBy(F.xxhash64("value", *FEATURES)).limit(most_labelled))
    labels = [row.label for row in sample.select("label").distinct().collect()]
    if len(labels) < 2:
        return found.withColumn("probability", F.lit(float(labels[0]) if labels else 0.5))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    model = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=6, seed=1,
                                   probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_prediction") \
        .fit(vectors.transform(sample))
    return model.transform(vectors.transform(found)).withColumn("probability", vector_to_array("_p")[1]) \
        .drop("_features", "_raw", "_p", "_prediction")


def scan(docs: DataFrame, labelled: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """All candidates in ``docs`` with the forest's judgement.

    ``docs`` has a unique ``doc_id`` (rows without one are left out), ``text`` and, as the path,
    ``source``; other columns are ignored. ``labelled`` holds reviewed findings
    as made by :func:`with_features` with a ``label``; without it, made-up
    findings with known labels train the forest. Returns ``doc_id``,
    ``start``, ``value``, ``probability`` and ``is_secret`` (``least`` or more).
    Null and empty texts have no candidates; repeated strings are reported
    wherever they stand.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("path"),
                       F.col("text").cast("string").alias("text"))
    words = dictionary(docs)
    found = cut_lineage(with_features(candidates(docs), words))
    judged = judge(found, example_labels(docs.sparkSession, words) if labelled is None else labelled)
    return judged.select("doc_id", "start", "value", "probability", (F.col("probability") >= least).alias("is_secret"))


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with every secret of ``findings`` (as from :func:`scan`) replaced in its document's text."""
    secrets = findings.where("is_secret").groupBy("doc_id").agg(F.sort_array(
        F.collect_set(F.struct("start", F.length("value").alias("n"), "value")), asc=False).alias("_secrets"))
    # From the last one to the first, so that the places of the others stay right.
    text = F.aggregate("_secrets", F.col("text"), lambda t, s: F.concat(
        F.substring(t, F.lit(1), s["start"].cast("int")), F.lit(REPLACEMENT),
        F.substring(t, (s["start"] + s["n"] + 1).cast("int"), F.length(t))))
    # Long ones are also replaced where they are part of other strings, the longest first; short ones may be plain words.
    long = F.sort_array(F.transform(F.filter("_secrets", lambda s: s["n"] >= 16), lambda s: F.struct(s["n"], s["value"])), asc=False)
    text = F.aggregate(long, text, lambda t, s: F.replace(t, s["value"], F.lit(REPLACEMENT)))
    return docs.join(secrets, "doc_id", "left").withColumn(
        "text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(text)).select(docs.columns)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secret candidates of all documents, with a digest in place of the string itself."""
    return scan(load_table(spark, tables, "documents")).select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("sha256"), "probability", "is_secret")
