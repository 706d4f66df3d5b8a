"""Source divergence audit: how far the words of each source are from those of the others.

Documents are grouped by language and source. Every group gives each kept term of its language a
smoothed probability, as an integer of billionths. Two sources differ by the sum of the absolute
differences over all kept terms.

The comparison is a cube of groups by groups by terms. Groups and terms are dealt into blocks;
a slice holds the probabilities of one block of groups for one block of terms and is copied to
each cell that needs it. A cell, the task's unit of work, compares two slices and returns one
partial sum for each pair of groups; the partial sums are added along the term axis. Slices have
a bounded size, so neither a frequent term nor a large source meets in one task.

Edge cases: null text, language and source count as empty ones; a document without terms still
makes its group; without kept terms all differences are zero; a source alone in its language has
no pairs; repeated documents count each time; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from akinita.llm.words import text_slices
from akinita.session import materialize, new_work_dir, table_path

MIN_DOCUMENTS = 30
SMOOTHING = 5
UNITS = 1_000_000_000
TOP_TERMS = 50
BLOCK_GROUPS = 64
BLOCK_TERMS = 4096

# Terms are runs of ASCII letters, in lower case, and of all characters beyond ASCII. In UTF-8
# both can be told byte by byte; every other byte becomes a blank.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32
                   for b in range(256))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, within slices of
    ``(lang, source, text)``."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column("text")):
            own = batch.slice(at, len(texts))
            at += len(texts)
            ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1]
            data = memoryview(texts.buffers()[2] or b"")[ends[0]:ends[-1]]
            plain = pa.StringArray.from_buffers(
                len(texts), pa.py_buffer((ends - ends[0]).tobytes()),
                pa.py_buffer(bytes(data).translate(TERM_BYTES)))
            lists = pc.ascii_split_whitespace(plain)
            words = lists.flatten().dictionary_encode()
            terms, codes = words.dictionary, words.indices.to_numpy(zero_copy_only=False)
            size = np.diff(lists.offsets.to_numpy())
            if not len(terms):
                continue
            names: dict[tuple[str, str], int] = {}
            group = np.array([names.setdefault(name, len(names)) for name in zip(*(
                pc.fill_null(own.column(c), "").to_pylist() for c in ("lang", "source")))])
            # One entry for each document and term, then one for each group and term.
            pair, n = np.unique(np.repeat(np.arange(len(own)), size) * len(terms) + codes,
                                return_counts=True)
            text, term = np.divmod(pair, len(terms))
            pair, place = np.unique(group[text] * len(terms) + term, return_inverse=True)
            total = np.bincount(place, n).astype(np.int64)
            group, term = np.divmod(pair, len(terms))
            langs, sources = (pa.array([x[k] for x in names], pa.string()) for k in (0, 1))
            out = pa.RecordBatch.from_arrays(
                [langs.take(pa.array(group)), sources.take(pa.array(group)),
                 terms.take(pa.array(term)), pa.array(total),
                 pa.array(np.bincount(place).astype(np.int64))],
                ["lang", "source", "term", "n", "docs"])
            yield out.filter(pc.not_equal(out.column("term"), ""))


def probability(count: str, total: str, terms: str) -> F.Column:
    """Smoothed share of a term in billionths, rounded down, plus one. Decimal numbers keep the
    product exact."""
    return F.expr(f"1 + (cast({UNITS} as decimal(10, 0)) * cast({count} + {SMOOTHING} as decimal(19, 0)))"
                  f" div cast({total} + {SMOOTHING} * {terms} as decimal(19, 0))")


def pack_slice(rows: pa.Table) -> pa.Table:
    """One slice: its groups' probabilities of the block's terms, group by group. Rows without a
    term name the groups and what terms that a group lacks get there."""
    named = pc.is_null(rows.column("place"))
    groups, real = rows.filter(named), rows.filter(pc.invert(named))
    sources = groups.column("source").combine_chunks()
    table = np.repeat(groups.column("p").to_numpy()[:, None], groups.column("width")[0].as_py(), axis=1)
    own = pc.index_in(real.column("source"), sources).to_numpy()
    table[own, real.column("place").to_numpy()] = real.column("p").to_numpy()
    return pa.table({
        "lang": groups.column("lang")[:1], "groups": groups.column("groups")[:1],
        "terms": groups.column("terms")[:1], "data": pa.array([table.astype("<i8").tobytes()]),
        "sources": pa.array([sources.to_pylist()], pa.list_(pa.string()))}
    ).select(["lang", "groups", "terms", "sources", "data"])


def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each cell the partial differences of its pairs of groups, in both directions."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            a, b = row["sources"], row["sources_2"]
            first = np.frombuffer(row["data"], "<i8").reshape(len(a), -1)
            second = np.frombuffer(row["data_2"], "<i8").reshape(len(b), -1)
            part = np.stack([np.abs(second - own).sum(axis=1) for own in first])
            same = row["groups"] == row["groups_2"]
            x, y = np.nonzero(~np.eye(len(a), dtype=bool) if same else np.ones(part.shape, bool))
            source, item, value = pa.array(a).take(pa.array(x)), pa.array(b).take(pa.array(y)), part[x, y]
            if not same:
                source, item = pa.concat_arrays([source, item]), pa.concat_arrays([item, source])
                value = np.concatenate([value, value])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["lang"]] * len(source), pa.string()), source, item, pa.array(value)],
                ["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                  top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for the groups of ``(lang, source, text)``.

    Part ``pair`` ranks the other sources of the language by their difference over all terms
    that at least ``min_documents`` documents of the language hold. Part ``term`` ranks the terms
    that the source uses more than its language as a whole, up to ``top_terms``. The largest
    value comes first, equal ones in the order of their names."""
    folder = new_work_dir(docs.sparkSession, "divergence")
    groups = materialize(docs.select(
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct(), f"{folder}/groups")
    counts = materialize(
        docs.select("lang", "source", "text")
        .mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
        f"{folder}/counts")

    # Kept terms get a block and a place in it. Blocks are dealt by hash, so a window over one
    # sorts a few thousand terms whatever the vocabulary's size.
    kept = materialize(
        counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_documents).drop("docs"), f"{folder}/kept")
    langs = (groups.groupBy("lang").agg(F.count("*").alias("sources")).join(
        kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total")),
        "lang", "left").na.fill(0)
        .withColumns({"group_blocks": F.expr(f"1 + sources div {BLOCK_GROUPS}"),
                      "term_blocks": F.expr(f"1 + v div {BLOCK_TERMS}")}))
    placed = materialize(
        kept.join(langs, "lang").withColumn("terms", F.expr("pmod(xxhash64(term), term_blocks)"))
        .withColumn("place", F.row_number().over(
            Window.partitionBy("lang", "terms").orderBy("term")) - 1)
        .select("lang", "term", "terms", "place", "lang_n"), f"{folder}/placed")
    used = counts.join(placed, ["lang", "term"]).select(
        "lang", "source", "term", "terms", "place", "n", "lang_n")
    sizes = materialize(
        groups.join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")),
                    ["lang", "source"], "left").na.fill(0, ["total"]).join(langs, "lang")
        .withColumn("groups", F.expr("pmod(xxhash64(source), group_blocks)")), f"{folder}/sizes")
    used = used.join(sizes, ["lang", "source"]).withColumn("p", probability("n", "total", "v"))

    most = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    excess = F.col("p") - probability("lang_n", "lang_total", "v")
    terms = (used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                         excess.alias("value")).where("value > 0")
             .withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= top_terms))

    widths = placed.groupBy("lang", "terms").agg(F.count("*").cast("int").alias("width"))
    columns = ["lang", "groups", "terms", "source", "place", "p", "width"]
    empty = (sizes.withColumn("terms", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
             .join(widths, ["lang", "terms"], "left").na.fill(0, ["width"])
             .withColumns({"place": F.lit(None).cast("int"), "p": F.when(
                 F.col("v") > 0, probability("0", "total", "greatest(v, 1)")).otherwise(0)}))
    slices = materialize(
        used.withColumn("width", F.lit(0)).select(*columns).unionByName(empty.select(*columns))
        .groupBy("lang", "groups", "terms").applyInArrow(
            pack_slice, "lang string, groups long, terms long, sources array<string>, data binary"),
        f"{folder}/slices")
    last = slices.groupBy("lang").agg(F.max("groups").alias("last"))
    here = slices.join(last, "lang").withColumn(
        "groups_2", F.explode(F.sequence("groups", "last"))).drop("last")
    there = slices.select("lang", "terms", F.col("groups").alias("groups_2"),
                          F.col("sources").alias("sources_2"), F.col("data").alias("data_2"),
                          F.explode(F.sequence(F.lit(0), "groups")).alias("groups"))
    pairs = (here.join(there, ["lang", "groups", "groups_2", "terms"])
             .mapInArrow(compare_cells, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(most)))
    return pairs.unionByName(terms)


def corpus_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(spark.read.parquet(table_path(folder, "documents")))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
           'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
groups AS (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
kept AS (SELECT lang, term, count(*) AS lang_n FROM docs GROUP BY lang, term
         HAVING count(DISTINCT doc) >= 30),
langs AS (SELECT lang, count(*) AS v, sum(lang_n) AS lang_total FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM docs JOIN kept USING (lang, term)
           GROUP BY lang, source, term),
totals AS (SELECT lang, source, coalesce(sum(n), 0) AS total
           FROM groups LEFT JOIN counts USING (lang, source) GROUP BY lang, source),
p AS (SELECT lang, source, term, coalesce(n, 0) AS n,
             1 + 1000000000::HUGEINT * (coalesce(n, 0) + 5) // (total + 5 * v) AS p,
             1 + 1000000000::HUGEINT * (lang_n + 5) // (lang_total + 5 * v) AS q
      FROM totals JOIN langs USING (lang) JOIN kept USING (lang)
      LEFT JOIN counts USING (lang, source, term)),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum(abs(a.p - b.p)) AS value
          FROM p a JOIN p b USING (lang, term) WHERE a.source <> b.source GROUP BY ALL
          UNION ALL
          SELECT a.lang, a.source, 'pair', b.source, 0 FROM groups a JOIN groups b USING (lang)
          WHERE a.source <> b.source AND a.lang NOT IN (SELECT lang FROM langs)),
parts AS (SELECT * FROM pairs UNION ALL
          SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
