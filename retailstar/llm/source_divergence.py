"""How the sources of each language differ in the terms that they use.

Every (language, source) group and every language gets a smoothed share for
each of the language's common terms, as a whole number of billionths, so all
comparisons are exact. Groups are compared in pairs, and each group's own terms
are those that it uses more than its language does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches, map_groups, slices
from retailstar.llm.term_runs import count_terms
from retailstar.session import new_work_dir

LEAST_DOCUMENTS = 30  # a language keeps the terms that so many of its documents hold
TOP_TERMS = 50
BILLION = 1_000_000_000
SLICE = 8_000_000  # bytes of text sorted at once; longer slices leave fewer repeated terms to shuffle
SMALL = 100_000  # most rows of a table that is broadcast
SHARES = 100_000  # about so many shares are compared by one task at a time
CELLS = 4_000_000  # entries of the arrays that it compares them in


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _side(df: DataFrame) -> DataFrame:
    """The table for a join: broadcast if it has at most ``SMALL`` rows, else left to Spark."""
    return F.broadcast(df) if df.count() <= SMALL else df


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, occurrences ``n`` and documents ``df``; all texts, each read once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            codes = [pc.dictionary_encode(part.column(c)) for c in ("lang", "source")]
            group = (codes[0].indices.to_numpy().astype(np.int64) * len(codes[1].dictionary) + codes[1].indices.to_numpy())
            order = np.argsort(group, kind="stable")
            for terms, of_term, n, documents in count_terms(part.column("text").take(pa.array(order)), group[order]):
                lang, source = np.divmod(of_term, len(codes[1].dictionary))
                yield pa.RecordBatch.from_arrays(
                    [codes[0].dictionary.take(pa.array(lang)), codes[1].dictionary.take(pa.array(source)),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n), pa.array(documents)],
                    names=["lang", "source", "term", "n", "df"])

    counted = map_batches(docs, run, "lang string, source string, term string, n bigint, df bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("df").alias("df"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 5) / (total + 5 terms)), exactly; null where there are no terms."""
    part = (F.lit(BILLION).cast("decimal(10,0)") * (count + 5).cast("decimal(19,0)")).cast("decimal(38,0)")
    return F.call_function("div", part, (total + 5 * terms).cast("decimal(38,0)")) + 1


def _distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``: the sum over all terms of how far their shares lie apart.

    ``shares`` has the terms that a source uses, with their share ``p``;
    ``groups`` has each source's share ``unused`` of a term that it doesn't use.
    A language's terms are dealt out to blocks, each of which gets all its sources.
    """
    schema = "lang string, source string, item string, value bigint"

    def compare(table: pa.Table) -> pa.Table:
        known = table.filter(pc.is_null(table["term"]))
        sources = known["source"].to_pylist()
        unused = known["p"].to_numpy()
        used = table.filter(pc.is_valid(table["term"]))
        column = pc.index_in(used["source"], value_set=pa.array(sources, pa.string())).to_numpy()
        row = pc.dictionary_encode(used["term"].combine_chunks()).indices.to_numpy()
        order = np.argsort(row, kind="stable")
        row, column, p = row[order], column[order], used["p"].to_numpy()[order]
        total = np.zeros((len(sources), len(sources)), np.int64)
        step = max(1, CELLS // len(sources))
        for at in range(0, int(row[-1]) + 1 if len(row) else 0, step):
            some = slice(*np.searchsorted(row, [at, at + step]))
            dense = np.tile(unused[:, None], int(row[some][-1]) + 1 - at)
            dense[column[some], row[some] - at] = p[some]
            for i in range(len(sources) - 1):
                total[i, i + 1:] += np.abs(dense[i + 1:] - dense[i]).sum(axis=1)
        total += total.T
        a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
        names = pa.array(sources, pa.string())
        return pa.table({"lang": pa.repeat(table["lang"][0], len(a)), "source": names.take(pa.array(a)),
                         "item": names.take(pa.array(b)), "value": total[a, b]})

    # every term lies in one block, and a block's size depends on neither the language nor the source
    used = shares.select("lang", "source", "term", "p", F.expr("pmod(xxhash64(term), blocks)").alias("block"))
    every = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("unused").alias("p"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))
    parts = map_groups(used.unionByName(every), ["lang", "block"], compare, schema)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each source.

    A language keeps the V terms that at least ``least`` of its documents hold.
    Where a group has ``count`` occurrences of a kept term among N of all kept
    ones, the term's share is 1 + floor(10^9 (count + 5) / (N + 5 V)).

    ``part`` 'pair' has a row per other source of the language, with the sum of
    the shares' differences over all kept terms, 0 if there are none. ``part``
    'term' has the up to ``top`` terms that a group uses and whose share is
    above the language's, with that difference. ``rank`` counts from 1 by
    falling value, then by rising item. Null texts, languages and sources count
    as ''. A language's only source without such terms has no row; an empty
    table gives none.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = term_counts(docs)
    of_term = Window.partitionBy("lang", "term")
    kept = _written(counts.withColumn("df", F.sum("df").over(of_term)).withColumn("in_lang", F.sum("n").over(of_term))
                    .where(F.col("df") >= least).drop("df"), "terms")

    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"),
                                     F.greatest(F.lit(1), F.round(F.count("*") / SHARES)).cast("bigint").alias("blocks"))
    groups = (docs.select("lang", "source").distinct()
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna({"total": 0, "terms": 0, "lang_total": 0, "blocks": 1})
              .withColumn("unused", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)))
    groups = _written(groups, "sources")
    shares = kept.join(_side(groups), ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))

    typical = (shares.withColumn("value", F.col("p") - _share(F.col("in_lang"), F.col("lang_total"), F.col("terms")))
               .where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    pairs = _distances(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (typical.withColumn("rank", rank).where(F.col("rank") <= top).unionByName(pairs.withColumn("rank", rank)))
