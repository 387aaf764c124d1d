"""Quality rules whose cutoffs carry a guarantee against false rejections.

Every text is measured once (words, symbols, repeated lines and windows,
stuttered words, capitals).  Four of these shares are rules: a text fails a
rule if its share exceeds the cutoff of its stratum (its language).  Cutoffs
come from labelled texts.  For each stratum, one chain of ever stricter joint
cutoffs for all rules is laid out from its bad and unlabelled texts, and tested on
the good ones.  Where good texts outnumber the unlabelled ones, a part of them, told
by a hash of the id, helps to lay out the chain and takes no part in the test.  A step
is certified while the exact (Clopper-Pearson) upper bound of its false-rejection rate
stays within ``max_false_rejection``.  A chain stops at its first failure, so only the
number of strata needs correcting for, which a Bonferroni share of ``error`` does.  With probability 1 - ``error``, no stratum loses more than
``max_false_rejection`` of its good texts to the learnt rules.  Among certified steps
the one that best separates bad from good texts is taken; a stratum with too few good
texts to certify anything (under 217 with four strata) is judged by the fixed rules alone.

Null texts have no words.  Rows with a null language form a stratum of their
own.  Repeated rows are judged alike, and texts of any length are measured whole.
An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.batches import map_batches, number_words, pieces, raw_texts, sum_by_text, written

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Cutoffs are tried on an even grid over the shares 0 to 1.
GRID = 200
#: One in so many good texts can be set aside to lay out a chain.
ASIDE = 4
RULES = ("symbol_share", "dup_line_share", "stutter_share", "capital_share")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ", ".join([f"{name} long" for name in COUNTS] + [f"{name} double" for name in RULES])


def in_repeated_windows(words: np.ndarray, lengths: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """Marks the words inside a window of ``width`` words (a power of two) that
    its text holds at least twice.  Windows are numbered by doubling: two equal
    halves make equal wholes, so no hash is involved."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    codes, span = words, 1
    while span < width:
        codes = codes[:-span] * (codes.max(initial=0) + 1) + codes[span:]
        codes = np.unique(codes, return_inverse=True)[1]
        span *= 2
    starts = np.flatnonzero(np.arange(len(codes)) + width <= ends[:len(codes)])
    owner = np.repeat(np.arange(len(lengths)), lengths)[starts]
    _, window, times = np.unique(owner * (codes.max(initial=0) + 1) + codes[starts],
                                 return_inverse=True, return_counts=True)
    repeated = starts[times[window] > 1]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + width, -1)
    return np.cumsum(edges[:-1]) > 0


def measure_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts and shares of each text."""
    texts = raw_texts(column)
    split = [text.split() for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    words, _ = number_words([word for words in split for word in words])
    owner = np.repeat(np.arange(len(texts)), lengths)
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    lines = [[line for line in text.split(b"\n") if line.strip(WHITE)] for text in texts]
    n_lines = np.array([len(own) for own in lines], np.int64)
    n_dup_lines = n_lines - np.array([len(set(own)) for own in lines], np.int64)
    points = pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False)
    white = np.array([len(text) - len(text.translate(None, WHITE)) for text in texts], np.int64)
    n_symbols = np.array([len(text) - len(text.translate(None, SYMBOLS)) for text in texts], np.int64)
    capitals = np.array([len(text) - len(text.translate(None, CAPITALS)) for text in texts], np.int64)
    word_chars = points - white
    n_repeat = sum_by_text(in_repeated_windows(words, lengths), lengths).astype(np.int64)
    return {
        "n_words": lengths, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat,
        "symbol_share": n_symbols / np.maximum(word_chars, 1),
        "dup_line_share": n_dup_lines / np.maximum(n_lines, 1),
        "stutter_share": sum_by_text(again, lengths) / np.maximum(lengths, 1),
        "capital_share": capitals / np.maximum(word_chars, 1),
    }


def measured(docs: DataFrame, key: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """One narrow row of counts and shares for each document."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = measure_texts(piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("key"), piece.column("stratum"), *map(pa.array, found.values())],
                ["key", "stratum", *found])

    rows = docs.select(F.col(key).alias("key"), F.col(stratum).cast("string").alias("stratum"), "text")
    return map_batches(rows, run, f"key {kind}, stratum string, {MEASURES}")


def upper_bound(failures: int, trials: int, error: float) -> float:
    """Exact upper confidence bound of a rate: the largest rate at which so few
    failures still have probability ``error``, found by bisection."""
    if failures >= trials:
        return 1.0
    i = np.arange(failures + 1)
    ways = np.array([math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) for k in i])
    low, high = failures / trials, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        chance = np.exp(ways + i * math.log(rate) + (trials - i) * math.log1p(-rate)).sum() if rate < 1 else 0.0
        low, high = (rate, high) if chance > error else (low, rate)
    return high


def choose_cutoff(good: np.ndarray, bad: np.ndarray, limit: float, error: float) -> float:
    """A certified cutoff from the numbers of good and bad texts in each bin of
    the share or rank; 1.0, which rejects nothing, if none is certified or useful.

    Equally good cutoffs lie between the two groups; the middle one is taken."""
    n_good, n_bad = int(good.sum()), int(bad.sum())
    lost, caught = good[::-1].cumsum()[::-1], bad[::-1].cumsum()[::-1]
    certified = {}
    for cut in range(len(good) - 1, 0, -1):
        if not n_good or upper_bound(int(lost[cut]), n_good, error) > limit:
            break
        certified[cut] = caught[cut] / max(n_bad, 1) - lost[cut] / n_good
    best = max(certified.values(), default=0.0)
    if best <= 0:
        return 1.0
    cuts = [cut for cut, gain in certified.items() if gain == best]
    return (sorted(cuts)[len(cuts) // 2] - 1) / GRID


def chain_of_cutoffs(bad: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Steps (rule, lowest rejected bin), each the one that catches most bad texts
    for the unlabelled ones it rejects.  Takes the numbers of texts by rule and bin."""
    caught, lost = (np.pad(counts[:, ::-1].cumsum(1)[:, ::-1], ((0, 0), (0, 1))) for counts in (bad, other))
    cuts = np.full(len(bad), GRID + 1)
    rules, steps = np.arange(len(bad)), []
    while len(steps) < GRID:
        gain, loss = (sums - sums[rules, cuts][:, None] for sums in (caught, lost))
        worth = np.where(gain > 0, gain / (np.maximum(loss, 0) + 1), 0)
        worth[:, 0] = 0  # a share of nothing breaks no rule
        rule, back = np.unravel_index(np.argmax(worth[:, ::-1]), worth.shape)
        cut = worth.shape[1] - 1 - int(back)
        if worth[rule, cut] <= 0:
            break
        cuts[rule] = cut
        steps.append((int(rule), cut))
    return steps


def learn_cutoffs(measures: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02,
                  error: float = 0.05) -> dict[str | None, dict[str, float]]:
    """Cutoffs by stratum and rule from all labelled documents.

    Only histograms reach the driver: at most GRID + 1 bins for each rule, label
    and stratum.  ``labels`` has ``doc_id`` and ``quality`` (1 is good).  No good text
    takes part in laying out the chain that it tests."""
    marks = labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").alias("key")).agg(
        F.min("quality").alias("good"))
    aside = (F.col("good") == 1) & (F.pmod(F.xxhash64("key"), F.lit(ASIDE)) == 0)
    bins = F.array(*[F.ceil(F.least(F.col(rule), F.lit(1.0)) * GRID).cast("int") for rule in RULES])
    binned = measures.join(marks, "key", "left").select(
        "stratum", "good", F.coalesce(aside, F.lit(False)).alias("aside"), bins.alias("bins"))
    counts = (binned.select("stratum", "good", "aside", F.posexplode("bins").alias("rule", "bin"))
              .groupBy("stratum", "good", "aside", "rule", "bin").count().collect())
    # histograms of bad, unlabelled, good and set-aside good texts
    groups: dict = {}
    for row in counts:
        table = groups.setdefault(row["stratum"], np.zeros((4, len(RULES), GRID + 1), np.int64))
        group = 1 if row["good"] is None else 3 if row["aside"] else 2 if row["good"] else 0
        table[group, row["rule"], row["bin"]] += row["count"]
    spared = {stratum for stratum, (_, other, good, kept) in groups.items() if other.sum() < good.sum() + kept.sum()}
    tables = {stratum: (bad, other + kept if stratum in spared else other)
              for stratum, (bad, other, _, kept) in groups.items()}
    chains = {stratum: chain_of_cutoffs(*table) for stratum, table in tables.items()}
    chains = {stratum: steps for stratum, steps in chains.items() if steps}
    if not chains:
        return {}
    # a text's rank is the higher, the earlier in the chain it is rejected
    ranks = []
    for stratum, steps in chains.items():
        own = np.zeros((len(RULES), GRID + 1), np.int64)
        for number, (rule, cut) in reversed(list(enumerate(steps))):
            own[rule, cut:] = GRID - number
        ranks.append((stratum, stratum in spared, own.tolist()))
    ranked = measures.sparkSession.createDataFrame(ranks, "name string, spared boolean, ranks array<array<int>>")
    rank = F.greatest(*[F.col("ranks")[rule][F.col("bins")[rule]] for rule in range(len(RULES))])
    tested = (binned.where("good is not null").join(ranked, F.col("stratum").eqNullSafe(F.col("name")))
              .where("NOT (aside AND spared)")
              .groupBy("stratum", "good", rank.alias("rank")).count().collect())
    found = {stratum: np.zeros((2, GRID + 1), np.int64) for stratum in chains}
    for row in tested:
        found[row["stratum"]][row["good"], row["rank"]] += row["count"]
    cutoffs = {}
    for stratum, steps in chains.items():
        bad, good = found[stratum]
        lowest = choose_cutoff(good, bad, max_false_rejection, error / len(chains))
        cutoffs[stratum] = {rule: 1.0 for rule in RULES}
        for rule, cut in steps[:GRID - round(lowest * GRID)]:
            cutoffs[stratum][RULES[rule]] = (cut - 1) / GRID
    return cutoffs


def base_failed():
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judged(measures: DataFrame, cutoffs: dict[str | None, dict[str, float]]) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the measures."""
    broken = F.lit(False)
    for stratum, rules in cutoffs.items():
        for rule, cutoff in rules.items():
            if cutoff < 1:
                broken = broken | (F.col("stratum").eqNullSafe(F.lit(stratum)) & (F.col(rule) > cutoff))
    return measures.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~broken)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """Counts, shares and verdict of every document, with cutoffs learnt from
    those that ``labels`` marks."""
    measures = written(measured(docs, key, stratum), "quality_measures")
    return judged(measures, learn_cutoffs(measures, labels)).withColumnRenamed("key", key)


def keep_good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """The documents that pass, with all their columns.

    Cutoffs are learnt from narrow measures, then each document is measured
    where it is read, so no text is shuffled."""
    cutoffs = learn_cutoffs(written(measured(docs, key, stratum), "quality_measures"), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = measure_texts(piece.column("text"))
            kept = (found["n_words"] >= MIN_WORDS) & (
                100 * found["n_repeat_words"] <= MAX_REPEATED_PERCENT * found["n_words"])
            strata = np.array(piece.column(stratum).cast(pa.string()).to_pylist(), object)
            for name, rules in cutoffs.items():
                own = np.array([other == name for other in strata], bool)
                for rule, cutoff in rules.items():
                    kept &= ~(own & (found[rule] > cutoff)) | (cutoff >= 1)
            yield piece.filter(pa.array(kept))

    return map_batches(docs, run, docs.schema)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind it."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return apply_quality_rules(docs, labels).select("doc_id", *COUNTS, "base_failed", "kept", *RULES)
