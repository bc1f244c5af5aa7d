"""An explainable additive regression model trained on Spark: one score per bin or category of each feature.

The model is intercept + one score per feature, looked up from the bin or category of the
feature's value (Lou, Caruana and Gehrke, KDD 2012). It is fitted by cyclic gradient boosting with
squared loss, for which every boosting step needs only the count and target sum of every bin and
the co-occurrence counts of every pair of bins of different features. Training therefore reads the
data a fixed number of times, whatever the number of boosting rounds and of categories:

1. Each category of a text feature gets a level, its smoothed mean target, so that text features
   can be binned like numeric ones.
2. Bin edges come from exact counts, so the partitioning of the rows cannot move them.
3. The bin statistics are summed batch by batch on the executors. Boosting runs on them; their
   size depends on the number of bins only.
4. Each category starts from the score of its level's bin and moves by the mean of what is
   left of its own rows' targets.

Categories and their scores stay in a table, however many there are; only numeric bins reach the
driver. NULL has a bin of its own. A value beyond the training range falls in the edge bin; a
category never seen in training scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcast.operators.stats import DEFAULT_BROADCAST_BYTES
from wardcast.session import written

INTERCEPT = "intercept"
FOLD = "_fold"
#: Rows that a task counts at once.
ROWS_AT_ONCE = 1 << 17
#: Combinations of shared features that a task counts together; a feature that would lead to more is counted alone.
MOST_KINDS = 4096


@dataclass
class Term:
    """Shape function of one feature over ordered bins. Bin 0 is NULL, bins 1..len(cuts)+1 follow the edges."""

    name: str
    cuts: list[float]
    low: float | None = None
    high: float | None = None
    scores: np.ndarray | None = None
    counts: np.ndarray | None = None

    @property
    def n_bins(self) -> int:
        return len(self.cuts) + 2

    def bins_of(self, values: np.ndarray) -> np.ndarray:
        """Bin of each value; NaN stands for NULL."""
        return np.where(np.isnan(values), 0, np.searchsorted(self.cuts, values, side="right") + 1)

    def labels(self) -> list[tuple[str | None, float | None, float | None]]:
        """(bin_label, bin_low, bin_high) of each bin, in bin order."""
        edges, last = [self.low, *self.cuts, self.high], len(self.cuts)
        ranges = [(f"[{lo!r}, {hi!r}{']' if i == last else ')'}", lo, hi) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]
        return [(None, None, None), *ranges]


@dataclass
class AdditiveModel:
    """`terms` are the numeric features; `categories` (term, category, score, n_rows) holds the text features."""

    intercept: float
    features: list[str]
    terms: list[Term]
    categories: DataFrame
    n_rows: int

    @property
    def text_features(self) -> list[str]:
        numeric = {t.name for t in self.terms}
        return [c for c in self.features if c not in numeric]

    def split(self, names: Sequence[str]) -> tuple["AdditiveModel", "AdditiveModel"]:
        """(the intercept and the other terms, the named terms with no intercept).

        The model is a sum, so the two parts' predictions add up to the whole model's
        (up to the order of floating-point additions).
        """
        rest, part = ([c for c in self.features if (c in set(names)) == named] for named in (False, True))
        return tuple(
            replace(self, intercept=intercept, features=some, terms=[t for t in self.terms if t.name in some])
            for intercept, some in ((self.intercept, rest), (0.0, part))
        )

    def term_table(self, spark: SparkSession) -> DataFrame:
        """One row per term and bin or category, and one for the intercept."""
        rows = [(INTERCEPT, "all", None, None, float(self.intercept), int(self.n_rows))]
        for t in self.terms:
            rows += [(t.name, label, lo, hi, float(s), int(n)) for (label, lo, hi), s, n in zip(t.labels(), t.scores, t.counts)]
        numeric = spark.createDataFrame(rows, "term string, bin_label string, bin_low double, bin_high double, score double, n_rows bigint")
        none = F.lit(None).cast("double")
        text = self.categories.where(F.col("term").isin(self.text_features))
        return numeric.union(text.select("term", "category", none, none, "score", "n_rows"))


def look_up(rows: DataFrame, table: DataFrame, columns: Sequence[str], value: str, alias: str, by: Sequence[str] = ()) -> DataFrame:
    """Add `alias`0, `alias`1, ...: the `value` that `table` holds for each text column's category, else NULL.

    Each column's categories are measured on their own: free text with very many of them shuffles
    the rows once, and the other columns' few categories are still broadcast.
    """
    length = F.coalesce(F.octet_length("category"), F.lit(0)) + 32
    sizes = {r["term"]: r["size"] for r in table.groupBy("term").agg(F.sum(length).alias("size")).collect()} if columns else {}
    for i, c in enumerate(columns):
        side = table.where(F.col("term") == c).select(*(F.col(k).alias(f"_by_{k}") for k in by), F.col("category").alias("_category"), F.col(value).alias(f"{alias}{i}"))
        if sizes.get(c, 0) <= DEFAULT_BROADCAST_BYTES:
            side = F.broadcast(side)
        same = F.col(c).cast("string").eqNullSafe(F.col("_category"))
        for k in by:
            same = same & (F.col(k) == F.col(f"_by_{k}"))
        rows = rows.join(side, same, "left").drop("_category", *(f"_by_{k}" for k in by))
    return rows


def _by_text(columns: Sequence[str]) -> Column:
    """One (term, category) row per text column."""
    return F.inline(F.array(*(F.struct(F.lit(c).alias("term"), F.col(c).cast("string").alias("category")) for c in columns)))


def _exact(df: DataFrame, target: str) -> Column:
    """The target in a type whose sums are exact, so that the order of the rows cannot move them; whole numbers need no decimals."""
    whole = isinstance(df.schema[target].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    return F.col(target).cast("long" if whole else "decimal(28,10)")


def _category_levels(rows: DataFrame, text: Sequence[str], smoothing: float) -> DataFrame:
    """(fold, term, category, level): the mean target of each category, drawn towards 0 if it is rare."""
    sums = rows.select(FOLD, "_mean", "_exact", _by_text(text)).groupBy(FOLD, "_mean", "term", "category").agg(F.sum("_exact").cast("double").alias("y"), F.count("*").alias("n"))
    left = F.col("y") - F.col("n") * F.col("_mean")
    return written(sums.select(FOLD, "term", "category", (left / (F.col("n") + smoothing)).alias("level")), "category-levels")


def in_bulk(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """(model, rows) of many batches at once, since counting has a cost for each call."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= ROWS_AT_ONCE:
            yield from pd.concat(waiting).groupby(FOLD)
            waiting = []
    if waiting:
        yield from pd.concat(waiting).groupby(FOLD)


def tables_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Many batches at once."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= ROWS_AT_ONCE:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def _rounded(x: np.ndarray) -> np.ndarray:
    """The values rounded down to 13 binary digits, which leaves few distinct values however many rows there are."""
    step = np.exp2(np.frexp(x)[1] - 13.0)
    return np.floor(x / step) * step + 0.0  # no negative zero


def quantile_bins(rows: DataFrame, bins: Sequence[int], names: Sequence[str]) -> dict[int, list[Term]]:
    """The terms of each model with their bin edges; `bins` gives the quantile bins of each of the columns _x0, _x1, ..."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for fold, part in in_bulk(batches):
            found = []
            for i in range(len(names)):
                x = np.sort(part[f"_x{i}"].dropna().to_numpy(dtype=float))
                cut = _rounded(x)
                first = np.flatnonzero(np.diff(cut, prepend=np.nan) != 0)
                end = np.append(first[1:], len(x))[: len(first)]
                found.append((np.full(len(first), i), cut[first], end - first, x[first], x[end - 1]))
            columns = map(np.concatenate, zip(*found))
            yield pd.DataFrame({FOLD: fold, **dict(zip(("f", "cut", "n", "low", "high"), columns))})

    found = rows.select(FOLD, *(f"_x{i}" for i in range(len(names)))).mapInPandas(run, f"{FOLD} int, f int, cut double, n bigint, low double, high double")
    counts = found.groupBy(FOLD, "f", "cut").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    feature = Window.partitionBy(FOLD, "f")
    upto = F.sum("n").over(feature.orderBy("cut").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.select("*", upto.alias("upto"), F.sum("n").over(feature).alias("all"))
    # A value is an edge if it holds a row whose rank is a multiple of a bin's share.
    share = F.array(*map(F.lit, bins))[F.col("f")] / F.col("all")
    edge = F.when(F.floor(F.col("upto") * share) > F.floor((F.col("upto") - F.col("n")) * share), F.col("cut"))
    found = placed.groupBy(FOLD, "f").agg(F.collect_list(edge).alias("cuts"), F.min("low").alias("low"), F.max("high").alias("high"))
    of = {(r[FOLD], r["f"]): r for r in found.collect()}
    terms: dict[int, list[Term]] = {}
    for fold in {fold for fold, _ in of}:
        terms[fold] = []
        for i, name in enumerate(names):
            r = of.get((fold, i))
            cuts = sorted(c for c in r["cuts"] if c > r["low"]) if r else []
            # The largest value gets a bin of its own: a top-code or an extreme value must not
            # pull the mean of the whole top quantile bin.
            if r and r["high"] > r["low"] and (not cuts or r["high"] > cuts[-1]):
                cuts.append(r["high"])
            terms[fold].append(Term(name, cuts, r and r["low"], r and r["high"]))
    return terms


def add_pairs(totals: Sequence[np.ndarray], weights: Sequence[np.ndarray | None], bins: np.ndarray, sizes: Sequence[int], shared: Sequence[int]) -> None:
    """Add to each total, for every two bins, the weights (None: the number) of the rows that are in both.

    `bins` has a row per feature. Bins are numbered through all features; totals hold the upper triangle.
    Many rows agree in all `shared` features. They are summed up first, so that a pair with such a
    feature is counted over the kinds of rows instead of over the rows.
    """
    start = np.cumsum([0, *sizes])
    kind, n_kinds, together = np.zeros(bins.shape[1], dtype=np.int64), 1, []
    for f in shared:
        joint = kind * sizes[f] + bins[f]
        found = np.flatnonzero(np.bincount(joint, minlength=n_kinds * sizes[f]))
        if len(found) <= MOST_KINDS:
            number = np.zeros(n_kinds * sizes[f], dtype=np.int64)
            number[found] = np.arange(len(found))
            kind, n_kinds = number[joint], len(found)
            together.append(f)
    alone = [f for f in range(len(sizes)) if f not in together]
    if together:
        example = np.zeros(n_kinds, dtype=np.int64)
        example[kind] = np.arange(len(kind))
        inside = np.zeros((n_kinds, start[-1]))
        inside[np.arange(n_kinds), bins[together][:, example] + start[together][:, None]] = 1
        ours = np.concatenate([np.arange(start[f], start[f + 1]) for f in together])
        others = np.setdiff1d(np.arange(start[-1]), ours)
        for total, weight in zip(totals, weights):
            table = inside * np.bincount(kind, weight, n_kinds)[:, None]
            for f in alone:
                table[:, start[f] : start[f + 1]] = np.bincount(kind * sizes[f] + bins[f], weight, n_kinds * sizes[f]).reshape(n_kinds, -1)
            sums = inside[:, ours].T @ table
            total[ours] += sums
            total[np.ix_(others, ours)] += sums[:, others].T
    for i, a in enumerate(alone):
        for b in alone[i:]:
            joint = bins[a] * sizes[b] + bins[b]
            for total, weight in zip(totals, weights):
                total[start[a] : start[a + 1], start[b] : start[b + 1]] += np.bincount(joint, weight, sizes[a] * sizes[b]).reshape(sizes[a], -1)


def bin_statistics(rows: DataFrame, models: dict[int, list[Term]], shared: Sequence[int] = ()) -> pd.DataFrame:
    """Per model, row counts of every pair of bins (g1, g2), and target sums where both are the same bin.

    `shared` are the numbers of features in which many rows agree.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, np.ndarray] = {}
        sums: dict[int, np.ndarray] = {}
        for fold, part in in_bulk(batches):
            terms, y = models[fold], part["_y"].to_numpy()
            sizes = [t.n_bins for t in terms]
            bins = np.stack([t.bins_of(part[f"_x{i}"].to_numpy(dtype=float)) for i, t in enumerate(terms)])
            if fold not in counts:
                counts[fold], sums[fold] = np.zeros((sum(sizes), sum(sizes))), np.zeros(sum(sizes))
            add_pairs([counts[fold]], [None], bins, sizes, shared)
            sums[fold] += np.concatenate([np.bincount(b, y, size) for b, size in zip(bins, sizes)])
        for fold, n in counts.items():
            g1, g2 = np.nonzero(np.triu(n))
            yield pd.DataFrame({FOLD: fold, "g1": g1, "g2": g2, "n": n[g1, g2].astype(np.int64), "y": np.where(g1 == g2, sums[fold][g1], 0.0)})

    long = rows.mapInPandas(run, f"{FOLD} int, g1 int, g2 int, n bigint, y double")
    return long.groupBy(FOLD, "g1", "g2").agg(F.sum("n").alias("n"), F.sum("y").alias("y")).toPandas()


def boost(terms: list[Term], stats: pd.DataFrame, rounds: int, learning_rate: float, smoothing: float) -> None:
    """Set the scores and counts of all terms by cyclic boosting on the bin statistics; scores are centred."""
    start = np.cumsum([0, *(t.n_bins for t in terms)])
    together, target = np.zeros((start[-1], start[-1])), np.zeros(start[-1])
    g1, g2 = stats["g1"].to_numpy(), stats["g2"].to_numpy()
    together[g1, g2] = together[g2, g1] = stats["n"].to_numpy()
    target[g1[g1 == g2]] = stats["y"].to_numpy()[g1 == g2]
    counts, scores = np.diag(together).copy(), np.zeros(start[-1])
    blocks = [slice(a, b) for a, b in zip(start, start[1:])]
    for _ in range(rounds):
        for block in blocks:
            left = target[block] - together[block] @ scores
            scores[block] += learning_rate * left / (counts[block] + smoothing)
            scores[block] -= counts[block] @ scores[block] / counts[block].sum()
    for term, block in zip(terms, blocks):
        term.counts = counts[block].astype(np.int64)
        term.scores = np.where(term.counts > 0, scores[block], 0.0)  # a bin without training rows scores 0


def scored_terms(df: DataFrame, models: dict[int, list[Term]], keep: Sequence[str], listed: bool = False) -> DataFrame:
    """The `keep` columns with `_total`, the sum of the terms' scores, and if `listed` with `_parts`, the single scores.

    `df` holds the terms' values as _x0, _x1, ...; its column `_fold` picks the model if there are several.
    """
    keep, several = list(keep), len(models) > 1
    size = len(next(iter(models.values())))
    schema = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep] + ["_total double"] + ["_parts array<double>"] * listed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.zeros((size, batch.num_rows))
            for fold, terms in models.items():
                at = batch.column("_model").to_numpy() == fold if several else slice(None)
                for i, term in enumerate(terms):
                    values = batch.column(f"_x{i}").to_numpy(zero_copy_only=False).astype(float)
                    parts[i, at] = term.scores[term.bins_of(values[at])]
            made = [pa.array(parts.sum(axis=0))]
            if listed:
                made.append(pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * size, parts.T.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *made], names=[*keep, "_total", "_parts"][: len(keep) + len(made)])

    model = [F.col(FOLD).alias("_model")] if several else []
    return df.select(*dict.fromkeys([*keep, *(f"_x{i}" for i in range(size))]), *model).mapInArrow(run, ", ".join(schema))


def category_leftovers(rows: DataFrame, models: dict[int, list[Term]], text: Sequence[str]) -> DataFrame:
    """(fold, term, category, start, left, n_rows): each category's score so far, and what the terms leave of its rows' targets.

    Tasks sum up many rows at once, so a category comes once for each lot of rows and not for every row.
    """
    names = [f"_x{i}" for i in range(len(next(iter(models.values()))))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables_of(batches):
            folds = table.column(FOLD).to_numpy()
            for fold in np.unique(folds):
                part = table if (folds == fold).all() else table.filter(pa.array(folds == fold))
                scores = [t.scores[t.bins_of(part.column(x).to_numpy().astype(float))] for t, x in zip(models[fold], names)]
                left = part.column("_y").to_numpy() - np.sum(scores, axis=0)
                for name, start in zip(text, scores):
                    codes = part.column(name).combine_chunks().dictionary_encode("encode")
                    at, size = codes.indices.to_numpy(), len(codes.dictionary)
                    first = np.zeros(size)
                    first[at] = start  # the same for all rows of a category
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(size, fold, dtype=np.int32)), pa.array([name] * size), codes.dictionary, pa.array(first), pa.array(np.bincount(at, left, size)), pa.array(np.bincount(at, minlength=size))],
                        names=[FOLD, "term", "category", "start", "left", "n_rows"],
                    )

    return rows.select(FOLD, "_y", *(F.col(c).cast("string").alias(c) for c in text), *names).mapInArrow(run, f"{FOLD} int, term string, category string, start double, left double, n_rows bigint")


def _category_scores(rows: DataFrame, models: dict[int, list[Term]], text: Sequence[str], smoothing: float) -> DataFrame:
    """(fold, term, category, score, n_rows); the text features are the first terms of the models.

    All text features move at once, each by its share of the step that would suit it alone, which
    cannot raise the squared error.
    """
    long = category_leftovers(rows, models, text)
    sums = long.groupBy(FOLD, "term", "category").agg(F.max("start").alias("start"), F.sum("left").alias("left"), F.sum("n_rows").alias("n_rows"))
    # NULL is a category of every text feature, with or without rows.
    nulls = [(fold, c, None, 0.0, 0.0, 0) for fold in models for c in text]
    sums = sums.union(rows.sparkSession.createDataFrame(nulls, sums.schema)).groupBy(FOLD, "term", "category").agg(*(F.sum(c).alias(c) for c in ("start", "left", "n_rows")))
    moved = F.col("start") + F.col("left") / (F.col("n_rows") + smoothing) / len(text)
    moved = written(sums.select(FOLD, "term", "category", moved.alias("score"), "n_rows"), "category-scores")
    centre = moved.groupBy(FOLD, "term").agg((F.sum(F.col("score") * F.col("n_rows")) / F.sum("n_rows")).alias("centre"))
    score = F.when(F.col("n_rows") > 0, F.col("score") - F.col("centre")).otherwise(0.0)
    return written(moved.join(F.broadcast(centre), [FOLD, "term"]).select(FOLD, "term", "category", score.alias("score"), "n_rows"), "categories")


def fit_additive_models(
    df: DataFrame,
    fold: str,
    features: Sequence[str],
    target: str,
    text_features: Sequence[str] = (),
    max_bins: int = 32,
    text_bins: int = 128,
    rounds: int = 300,
    learning_rate: float = 0.1,
    smoothing: float = 5.0,
    shared_features: Sequence[str] = (),
) -> dict[int, AdditiveModel]:
    """One model per value of the int column `fold`, all trained with the same passes.

    A row may train several models (nested backtest windows): give it once per model. `max_bins`
    and `text_bins` are the quantile bins of a numeric feature and of a text feature's levels.
    Many rows agree in all `shared_features`; naming them changes the time it takes, not the model.
    """
    text = [c for c in features if c in set(text_features)]
    numeric = [c for c in features if c not in set(text_features)]
    rows = df.where(F.col(target).isNotNull()).select(F.col(fold).cast("int").alias(FOLD), F.col(target).cast("double").alias("_y"), _exact(df, target).alias("_exact"), *features)
    means = {r[FOLD]: (r["mean"], r["n"]) for r in rows.groupBy(FOLD).agg((F.sum("_exact").cast("double") / F.count("*")).alias("mean"), F.count("*").alias("n")).collect()}
    spark = df.sparkSession
    middle = spark.createDataFrame([(f, mean) for f, (mean, _) in means.items()], f"{FOLD} int, _mean double")
    rows = rows.join(F.broadcast(middle), FOLD).withColumn("_y", F.col("_y") - F.col("_mean"))
    if text:
        rows = look_up(rows, _category_levels(rows, text, smoothing), text, "level", "_x", by=[FOLD])
    rows = rows.select(FOLD, "_y", *text, *(f"_x{i}" for i in range(len(text))), *(F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(numeric, len(text))))
    rows = written(rows, "training-rows")
    models = quantile_bins(rows, [text_bins] * len(text) + [max_bins] * len(numeric), text + numeric)
    stats = bin_statistics(rows.drop(*text), models, [i for i, c in enumerate(text + numeric) if c in set(shared_features)])
    for f, terms in models.items():
        boost(terms, stats[stats[FOLD] == f], rounds, learning_rate, smoothing)
    if text:
        categories = _category_scores(rows, models, text, smoothing)
    else:
        categories = spark.createDataFrame([], f"{FOLD} int, term string, category string, score double, n_rows bigint")
    return {
        f: AdditiveModel(means[f][0], list(features), terms[len(text) :], categories.where(F.col(FOLD) == f).drop(FOLD), means[f][1])
        for f, terms in models.items()
    }


def fit_additive_model(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    text_features: Sequence[str] = (),
    **options,
) -> AdditiveModel:
    """Fit the additive model of `target` on `features`; text features are listed in `text_features`."""
    one = df.withColumn(FOLD, F.lit(0))
    return fit_additive_models(one, FOLD, features, target, text_features, **options)[0]


def _prepared(df: DataFrame, model: AdditiveModel, keep: Sequence[Column | str]) -> DataFrame:
    """The kept columns, numeric values as _x0, ... and scores of text features as _s0, ..."""
    text = model.text_features
    df = look_up(df, model.categories, text, "score", "_s")
    values = [F.col(t.name).cast("double").alias(f"_x{i}") for i, t in enumerate(model.terms)]
    return df.select(*keep, *values, *(F.coalesce(f"_s{i}", F.lit(0.0)).alias(f"_s{i}") for i in range(len(text))))


def score(df: DataFrame, model: AdditiveModel, keep: Sequence[str] = ("id",), alias: str = "prediction") -> DataFrame:
    """Prediction of every row: intercept plus the score of each feature's bin or category.

    Scores of categories are joined. Numeric features go through an Arrow-batched binary search over
    the bin edges, which avoids one branch per bin of every feature in the query plan.
    """
    rows = _prepared(df, model, keep)
    text = sum((F.col(f"_s{i}") for i in range(len(model.text_features))), F.lit(float(model.intercept)))
    scored = scored_terms(rows.withColumn("_text", text), {0: model.terms}, [*keep, "_text"])
    return scored.select(*keep, (F.col("_text") + F.col("_total")).alias(alias))


def explain_local(df: DataFrame, model: AdditiveModel, key: str = "id") -> DataFrame:
    """One row per input row and term (intercept included): the value as text and its contribution."""
    texts = [F.col(c).cast("string").alias(f"_v{j}") for j, c in enumerate(model.features)]
    kept = [key, *(f"_v{j}" for j in range(len(texts))), *(f"_s{i}" for i in range(len(model.text_features)))]
    scored = scored_terms(_prepared(df, model, [key, *texts]), {0: model.terms}, kept, listed=True)
    of = {t.name: F.col("_parts")[i] for i, t in enumerate(model.terms)} | {c: F.col(f"_s{i}") for i, c in enumerate(model.text_features)}
    rows = [(INTERCEPT, F.lit(None).cast("string"), F.lit(float(model.intercept)))] + [(c, F.col(f"_v{j}"), of[c]) for j, c in enumerate(model.features)]
    structs = (F.struct(F.lit(name).alias("term"), value.alias("value"), part.alias("contribution")) for name, value, part in rows)
    return scored.select(key, F.inline(F.array(*structs)))


def explain_global(terms: DataFrame) -> DataFrame:
    """Importance of each term: the n_rows-weighted mean absolute score, and its bin count."""
    body = terms.where(F.col("term") != INTERCEPT)
    return body.groupBy("term").agg(
        F.coalesce(
            F.sum(F.abs(F.col("score")) * F.col("n_rows")) / F.nullif(F.sum("n_rows"), F.lit(0)), F.lit(0.0)
        ).alias("importance"),
        F.count(F.lit(1)).alias("n_bins"),
    )


def model_from_terms(terms: DataFrame, features: Sequence[str], text_features: Sequence[str]) -> AdditiveModel:
    """Rebuild a model from its stored term table. Only the numeric bins are collected."""
    text = F.col("term").isin(*text_features)
    bins = terms.where(~text).toPandas()
    whole = bins[bins["term"] == INTERCEPT].iloc[0]
    numeric = []
    for name in (c for c in features if c not in set(text_features)):
        # The NULL bin comes first, then a term without values, then the ranges in order.
        part = bins[bins["term"] == name].sort_values(["bin_low"], na_position="first", kind="stable")
        part = pd.concat([part[part["bin_label"].isna()], part[part["bin_label"].notna()]])
        lows = part["bin_low"].tolist()[1:]
        low, high = (None, None) if np.isnan(lows[0]) else (lows[0], part["bin_high"].iloc[-1])
        numeric.append(Term(name, lows[1:], low, high, part["score"].to_numpy(dtype=float), part["n_rows"].to_numpy(dtype=np.int64)))
    categories = terms.where(text).select("term", F.col("bin_label").alias("category"), "score", "n_rows")
    return AdditiveModel(float(whole["score"]), list(features), numeric, categories, int(whole["n_rows"]))
