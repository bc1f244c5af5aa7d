"""Remove lines that many sites share, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wardcast.llm.common import broadcast_up_to, stored, text_key

#: Line hashes up to this number are broadcast (8 bytes each); more are joined by a shuffle.
MAX_BROADCAST = 1_000_000


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """One row per line that is not blank: (doc_id, text_key, site, n_lines, n_chars, pos, line, n).

    n_lines and n_chars are those of the whole text.
    """
    trimmed = F.transform(F.split("text", "\n"), F.trim)
    rows = docs.where("text is not null").select("doc_id", text_key().alias("text_key"), F.col(site).alias("site"), trimmed.alias("lines"))
    sizes = F.size(F.filter("lines", lambda line: line != "")), F.aggregate("lines", F.lit(0), lambda n, line: n + F.length(line))
    rows = rows.select("doc_id", "text_key", "site", sizes[0].alias("n_lines"), sizes[1].alias("n_chars"), "lines")
    rows = rows.select("doc_id", "text_key", "site", "n_lines", "n_chars", F.posexplode("lines").alias("pos", "raw")).where("raw != ''")
    return rows.withColumns({"line": F.xxhash64("raw"), "n": F.length("raw")}).drop("raw")


def spread_lines(docs: DataFrame, site: str = "source", min_sites: int = 10, sketch_bits: int = 12) -> DataFrame:
    """Hashes of the lines that at least `min_sites` different sites carry: (line).

    A HyperLogLog sketch of the sites is merged per line hash. Its relative error is about
    1.04 / sqrt(2 ** sketch_bits); lines whose estimate lies within four such errors (and at
    least one site) of the threshold are counted exactly. A null site is no site.
    """
    lines = _lines(docs, site).where("site is not null")
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg(F.col("site").cast("string"), sketch_bits).alias("sketch"))
    margin = max(1.0, min_sites * 4 * 1.04 / 2 ** (sketch_bits / 2))
    sites = sketches.select("line", F.hll_sketch_estimate("sketch").alias("sites")).where(F.col("sites") >= min_sites - margin)
    sites = stored(sites, "line-sites")
    sure = sites.where(F.col("sites") > min_sites + margin).select("line")
    near = broadcast_up_to(sites.where(F.col("sites") <= min_sites + margin).select("line"), MAX_BROADCAST)
    # Few sites per line remain after the first grouping, however often a line repeats.
    counted = lines.join(near, "line", "left_semi").select("line", "site").distinct().groupBy("line").count()
    return stored(sure.union(counted.where(F.col("count") >= min_sites).select("line")), "spread-lines")


def drop_spread_lines(docs: DataFrame, site: str = "source", min_sites: int = 10, max_share: float = 0.5) -> DataFrame:
    """Take boilerplate lines that many sites share out of the documents.

    Returns the columns of `docs` with `text` reduced, plus n_lines and n_removed. Lines are
    compared without white space at their ends; blank lines stay and are not counted. A
    shared line is boilerplate if `min_sites` sites carry it beside text of their own, that is,
    where shared lines make up at most `max_share` of the characters. It then goes from every
    document, however short. Other shared lines are passages of circulating texts; they stay,
    and so does a document of shared lines only: copies are left to near-duplicate removal.
    A null text stays null, with 0 lines.
    """
    shared = _lines(docs, site).join(broadcast_up_to(spread_lines(docs, site, min_sites), MAX_BROADCAST), "line", "left_semi")
    # Rows may repeat a doc_id and text; each line position counts once.
    hits = shared.groupBy("doc_id", "text_key", "n_lines", "n_chars").agg(F.collect_set(F.struct("pos", "line", "n")).alias("hits"), F.collect_set("site").alias("sites"))
    hits = stored(hits.where(F.size("hits") < F.col("n_lines")), "shared-lines")
    chars = F.aggregate("hits", F.lit(0), lambda n, hit: n + hit["n"])
    beside = hits.where(chars <= F.lit(max_share) * F.col("n_chars")).select("sites", F.explode("hits.line").alias("line"))
    beside = beside.select("line", F.explode("sites").alias("site")).distinct().groupBy("line").count()
    boilerplate = stored(beside.where(F.col("count") >= min_sites).select("line"), "boilerplate")
    bad = hits.select("doc_id", "text_key", F.inline("hits")).join(broadcast_up_to(boilerplate, MAX_BROADCAST), "line", "left_semi")
    removal = bad.groupBy("doc_id", "text_key").agg(F.collect_set("pos").alias("_removed"))
    keyed = docs.withColumn("_text_key", text_key())
    # The removals grow with the documents, so they are merged and never broadcast.
    removal = removal.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_key"}).hint("merge")
    joined = keyed.join(removal, keyed["doc_id"].eqNullSafe(removal["_doc_id"]) & (keyed["_text_key"] == removal["_key"]), "left")
    split = F.split("text", "\n")
    kept = F.array_join(F.filter(split, lambda line, i: ~F.array_contains("_removed", i)), "\n")
    out = joined.withColumns({
        "n_lines": F.coalesce(F.size(F.filter(split, lambda line: F.length(F.trim(line)) > 0)), F.lit(0)).cast("bigint"),
        "n_removed": F.coalesce(F.when(F.col("_removed").isNotNull(), F.size("_removed")), F.lit(0)).cast("bigint"),
        "text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept),
    })
    return out.select(*docs.columns, "n_lines", "n_removed")
