"""Secret scan of text tables with a random forest that removes false positives.

A pattern finds every long run of characters that could be a key or password, and values of any length and
with any punctuation that are assigned to a credential's name.  Most are not secrets: they are long words,
card numbers or digests.  A random forest, trained on labelled findings, tells them apart by
their length, how often the kind of character changes, how much of them dictionary words cover, the path
of the file they are in, and the words beside them.  The dictionary holds the most frequent words of the
whole corpus.  Everything runs as DataFrame expressions and Spark ML.

Without labelled findings of your own, ``rule_labels`` labels those whose format or surroundings leave no
doubt, and the forest judges the rest.

Defined results: null and empty texts have no findings; texts of any length are searched whole; rows that
repeat have their findings each; a null path counts as none; if the labels hold only one kind, every
finding gets it, and without any labels no finding is a secret.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens.session import materialize

#: Characters before and after a finding in which its neighbouring words are looked for.
BESIDE = 48

#: Words of the dictionary, and the shortest that count.
DICTIONARY_WORDS, SHORTEST_WORD = 500, 3

#: Names that announce a credential, names that announce a harmless number or digest, and paths of code that isn't in use.
CREDENTIAL_NAMES = r"(?i)(passw|pwd|secret(?!ar)|token(?!i[sz])|api.?key|access.?key|credential|auth(?!or(?!i[sz]))|private)"
PASSWORD_NAMES = r"(?i)(passw|pwd)"
HARMLESS_NAMES = r"(?i)(commit|sha\d*|md5|hash|checksum|digest|revision|uuid|guid|card|iban|phone|invoice|order|isbn)"
PLAIN_PATHS = r"(?i)(test|example|sample|mock|fixture|docs?/)"

#: Key formats that services publish for such scans.
KNOWN_KEYS = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^sk_live_[A-Za-z0-9]{24,}$|^xox[baprs]-[A-Za-z0-9-]{20,}$|^AIza[A-Za-z0-9_-]{35}$"

#: What stands between a name and the value assigned to it, with the rest of the name.
SIGN = r"[:=]=?>?\s{0,8}[\"']?"
ASSIGNS = r"[\w-]{0,32}[\"']?\s{0,8}" + SIGN

#: An assigned value: what is in quotes, or else all up to a blank, quote, comma or semicolon.  It has no blanks, and
#: calls, references and addresses without quotes are none.
VALUE = (
    r"(?:(?<=\")[^\s\"]+(?=\")|(?<=')[^\s']+(?=')"
    r"|(?<![\"'])(?![A-Za-z_][\w.]*[(\[]|[$<]|\w+://)[^\s\"'`,;:=>](?:[^\s\"'`,;]*[^\s\"'`,;.)}\]])?)"
)

#: Shortest run of characters that is a candidate anywhere.
LONG = 16

#: Numbers added up in a row before their sums are.
SUMMED_TOGETHER = 256

#: Plain numbers count only as passwords, as other names with "token" or "auth" in them often hold counts.
#: The sign is looked for before the name, which takes far longer and is rarely needed then.
CANDIDATE = (
    rf"(?<=[:=>\s\"'])(?<={SIGN})(?:(?<={PASSWORD_NAMES}{ASSIGNS})|(?<={CREDENTIAL_NAMES}{ASSIGNS})(?![0-9.]+(?:[^\w.]|$))){VALUE}"
    rf"|[A-Za-z0-9+/_-]{{{LONG},}}={{0,2}}"
)

FEATURES = ("length", "changes", "digits", "covered", "plain_path", "in_path", "credential_before", "credential_after", "harmless_before", "harmless_after")


def sums_before(sizes: str) -> Column:
    """For each number in an array column, the sum of those before it.

    An array is copied whenever it grows, so the numbers are summed in runs of ``SUMMED_TOGETHER``, then the runs.
    """

    def running(numbers: Column) -> Column:
        """The sum before each number and, in the end, that of all."""
        return F.aggregate(numbers, F.array(F.lit(0)), lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))

    firsts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(sizes)), F.lit(SUMMED_TOGETHER))
    runs = F.transform(firsts, lambda first: running(F.slice(sizes, first, SUMMED_TOGETHER)))
    before = F.slice(running(F.transform(runs, lambda run: F.element_at(run, -1))), 1, F.size(firsts))
    return F.flatten(F.zip_with(runs, before, lambda run, base: F.transform(F.slice(run, 1, F.size(run) - 1), lambda n: n + base)))


def find_candidates(docs: DataFrame, text: Column, **keep: Column) -> DataFrame:
    """One row per candidate with the ``keep`` columns: ``start`` in characters, ``found``, and the text ``before`` and ``after``.

    The text beside a candidate may hold other candidates, such as the long name of a variable.
    """
    between = F.split("text", CANDIDATE, -1)
    matches = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    searched = docs.select(*(c.alias(name) for name, c in keep.items()), text.alias("text")).where(F.col("text").rlike(CANDIDATE))
    pieces = F.flatten(F.zip_with("between", "matches", lambda gap, match: F.array(gap, match)))
    ends = F.transform(pieces, lambda piece: F.struct(F.left(piece, F.lit(BESIDE)).alias("first"), F.right(piece, F.lit(BESIDE)).alias("last")))
    gaps = F.slice("between", 1, F.size("matches"))
    steps = F.zip_with(gaps, "matches", lambda gap, match: F.length(gap) + F.length(match))
    cut = searched.select(*keep, between.alias("between"), matches.alias("matches")).withColumns({"ends": ends, "steps": steps})
    starts = F.zip_with(sums_before("steps"), gaps, lambda before, gap: before + F.length(gap))

    def beside(first: Column, last: Column, end: str, side: Callable[[Column, Column], Column]) -> Column:
        """``BESIDE`` characters from one side of some pieces joined, each of which was shortened before."""
        return side(F.array_join(F.slice("ends", first, last - first + 1)[end], ""), F.lit(BESIDE))

    # Candidate i is piece 2i + 2.  Of two pieces in a row one is a candidate, so 2 * BESIDE of them are long enough.
    rows = F.transform(
        "matches",
        lambda match, i: F.struct(
            match.alias("found"),
            beside(F.greatest(F.lit(1), 2 * i + 2 - 2 * BESIDE), 2 * i + 1, "last", F.right).alias("before"),
            beside(2 * i + 3, 2 * i + 2 + 2 * BESIDE, "first", F.left).alias("after"),
        ),
    )
    both = F.inline(F.zip_with(rows, starts, lambda row, at: F.struct(at.alias("start"), row["found"].alias("found"), row["before"].alias("before"), row["after"].alias("after"))))
    return cut.select(*keep, both)


def dictionary(texts: DataFrame, text: str = "text") -> list[str]:
    """The most frequent words of all texts, in lower case and longest first."""
    words = texts.select(F.explode(F.split(F.lower(F.col(f"`{text}`")), r"[^a-z]+")).alias("word"))
    counts = words.where(F.length("word") >= SHORTEST_WORD).groupBy("word").count()
    top = counts.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    return sorted((row.word for row in top), key=lambda word: (-len(word), word))


def with_features(findings: DataFrame, words: list[str], path: Column) -> DataFrame:
    """Add the forest's features to candidates."""
    size = F.length("found")
    change = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
    rest = F.regexp_replace(F.lower("found"), "|".join(words), "") if words else F.lower("found")
    near_before, near_after = F.regexp_extract("before", r"(?:\S+\s+){0,2}\S*\s*$", 0), F.regexp_extract("after", r"^\s*\S*(?:\s+\S+){0,2}", 0)
    values = {
        "length": size,
        "changes": F.regexp_count("found", F.lit(change)) / size,
        "digits": F.regexp_count("found", F.lit("[0-9]")) / size,
        "covered": 1 - F.length(rest) / size,
        "plain_path": F.coalesce(path.cast("string").rlike(PLAIN_PATHS), F.lit(False)),
        "in_path": F.col("before").rlike(r"[/.]$") | F.col("found").contains("/"),
        "credential_before": near_before.rlike(CREDENTIAL_NAMES),
        "credential_after": near_after.rlike(CREDENTIAL_NAMES),
        "harmless_before": near_before.rlike(HARMLESS_NAMES),
        "harmless_after": near_after.rlike(HARMLESS_NAMES),
    }
    return findings.withColumns({name: value.cast("double") for name, value in values.items()})


def rule_labels() -> Column:
    """1 for findings that are secrets without doubt, 0 for those that can't be, null for the rest.

    Secrets have a published key format, or hold digits, have eight characters or more and are assigned to a
    credential's name.  Plain words, plain numbers and digests named as such are not secrets.
    """
    assigned = F.col("before").rlike(CREDENTIAL_NAMES + r"[\w-]*[\"']?\s*[:=]\s*[\"']?$") & F.col("found").rlike("[0-9]") & (F.length("found") >= 8)
    plain = F.col("found").rlike(r"^([A-Za-z_/-]+|[0-9-]+)$") | F.col("before").rlike(HARMLESS_NAMES + r"[\w-]*[\"']?\s*[:= ]\s*[\"']?$")
    return F.when(F.col("found").rlike(KNOWN_KEYS) | assigned, 1).when(plain, 0)


def judge(findings: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``probability`` and ``is_secret`` to findings, by a forest trained on ``labelled`` ones (column ``label``).

    Every tree learns from all labelled findings.  Those with equal features are one row that weighs as much
    as they do together, so a very common kind of finding costs no more than a rare one.
    """
    known = labelled.where("label is not null").select(*FEATURES, F.col("label").cast("double").alias("label"))
    kinds = materialize(known.groupBy(*FEATURES, "label").agg(F.count("*").cast("double").alias("weight")))
    least, most = kinds.agg(F.min("label"), F.max("label")).first()
    if least == most:
        probability = F.lit(least or 0.0)
        return findings.withColumns({"probability": probability, "is_secret": probability >= 0.5})
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="forest_input")
    forest = RandomForestClassifier(
        featuresCol="forest_input", labelCol="label", weightCol="weight", predictionCol="forest_output", rawPredictionCol="forest_votes",
        probabilityCol="forest_shares", numTrees=50, maxDepth=8, bootstrap=False, seed=11,
    )
    scored = Pipeline(stages=[inputs, forest]).fit(kinds).transform(findings)
    return scored.withColumn("probability", vector_to_array("forest_shares")[1]).withColumn("is_secret", F.col("probability") >= 0.5).drop(
        "forest_input", "forest_output", "forest_votes", "forest_shares"
    )


def scan(docs: DataFrame, text: str = "text", path: str = "source", labelled: DataFrame | None = None, **keep: Column) -> DataFrame:
    """Every candidate of every text with its features, ``probability`` and ``is_secret``.

    ``keep`` names columns to carry along, such as the document's id.  ``labelled`` holds labelled findings
    with the same features and a column ``label``; without it the findings are labelled by rule.
    """
    whole = F.col(f"`{text}`").cast("string")
    found = find_candidates(docs, whole, **keep, path=F.col(f"`{path}`"))
    findings = materialize(with_features(found, dictionary(docs, text), F.col("path")).withColumn("label", rule_labels()))
    return judge(findings, findings if labelled is None else labelled)


def blank(text: Column, secret: Column, mark: str) -> Column:
    """The text with a secret replaced wherever it stands.

    A short one isn't replaced inside longer words, and a short plain word or number only where it is assigned.
    """
    mixed = secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
    start = F.when(mixed, r"(?<![A-Za-z0-9])").otherwise(r"(?<=[:=>]\s{0,8}[\"']?)")
    pattern = F.concat(start, F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    literal = mark.replace("\\", r"\\").replace("$", r"\$")
    return F.when(F.length(secret) >= LONG, F.replace(text, secret, F.lit(mark))).otherwise(F.regexp_replace(text, pattern, F.lit(literal)))


def redact(docs: DataFrame, text: str = "text", path: str = "source", mark: str = "[SECRET]") -> DataFrame:
    """The same documents with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    key = F.xxhash64(F.col(f"`{text}`"))
    findings = scan(docs, text, path, text_key=key).where("is_secret")
    # Kept as a table of its own, so that Spark can split the copies of a very common text in the join.
    secrets = materialize(findings.groupBy("text_key").agg(F.collect_set("found").alias("secrets")))
    longest_first = F.array_sort("secrets", lambda a, b: F.length(b) - F.length(a))
    keyed = docs.select(F.struct("*").alias("document"), key.alias("own_key"))
    clean = F.aggregate(longest_first, F.col(f"document.`{text}`"), lambda rest, secret: blank(rest, secret, mark))
    joined = keyed.join(secrets, F.col("own_key") == F.col("text_key"), "left")
    columns = [
        F.when(F.col("secrets").isNull(), F.col(f"document.`{c}`")).otherwise(clean).alias(c) if c == text else F.col(f"document.`{c}`")
        for c in docs.columns
    ]
    return joined.select(*columns)
