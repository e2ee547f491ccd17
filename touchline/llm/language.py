"""Language of documents by Bayesian fusion of text and metadata.

The text gives a likelihood for each language from byte trigrams.  The declared
language of the markup and the address suffix add likelihoods of their own,
learned from how often each value goes with each text language.  The prior of a
host is its own language mix, smoothed towards that of its domain, which is
smoothed towards that of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from touchline.llm.text import LOWER, Block, annotate, blocks, mix, per_document, stored


# Text whose trigrams fit no known language better than chance.
UNKNOWN = "und"

# Codes for undetermined, several, uncoded and no languages.
NO_LANGUAGE = (UNKNOWN, "mul", "mis", "zxx")

# Three-letter codes of languages that also have a two-letter one, so that both name one language.
SHORT_CODES = dict(pair.split(":") for pair in """
aar:aa abk:ab afr:af aka:ak alb:sq amh:am ara:ar arg:an arm:hy asm:as ava:av ave:ae aym:ay aze:az bak:ba
bam:bm baq:eu bel:be ben:bn bih:bh bis:bi bod:bo bos:bs bre:br bul:bg bur:my cat:ca ces:cs cha:ch che:ce
chi:zh chu:cu chv:cv cor:kw cos:co cre:cr cym:cy cze:cs dan:da deu:de div:dv dut:nl dzo:dz ell:el eng:en
epo:eo est:et eus:eu ewe:ee fao:fo fas:fa fij:fj fin:fi fra:fr fre:fr fry:fy ful:ff geo:ka ger:de gla:gd
gle:ga glg:gl glv:gv gre:el grn:gn guj:gu hat:ht hau:ha heb:he her:hz hin:hi hmo:ho hrv:hr hun:hu hye:hy
ibo:ig ice:is ido:io iii:ii iku:iu ile:ie ina:ia ind:id ipk:ik isl:is ita:it jav:jv jpn:ja kal:kl kan:kn
kas:ks kat:ka kau:kr kaz:kk khm:km kik:ki kin:rw kir:ky kom:kv kon:kg kor:ko kua:kj kur:ku lao:lo lat:la
lav:lv lim:li lin:ln lit:lt ltz:lb lub:lu lug:lg mac:mk mah:mh mal:ml mao:mi mar:mr may:ms mkd:mk mlg:mg
mlt:mt mon:mn mri:mi msa:ms mya:my nau:na nav:nv nbl:nr nde:nd ndo:ng nep:ne nld:nl nno:nn nob:nb nor:no
nya:ny oci:oc oji:oj ori:or orm:om oss:os pan:pa per:fa pli:pi pol:pl por:pt pus:ps que:qu roh:rm ron:ro
rum:ro run:rn rus:ru sag:sg san:sa sin:si slk:sk slo:sk slv:sl sme:se smo:sm sna:sn snd:sd som:so sot:st
spa:es sqi:sq srd:sc srp:sr ssw:ss sun:su swa:sw swe:sv tah:ty tam:ta tat:tt tel:te tgk:tg tgl:tl tha:th
tib:bo tir:ti ton:to tsn:tn tso:ts tuk:tk tur:tr twi:tw uig:ug ukr:uk urd:ur uzb:uz ven:ve vie:vi vol:vo
wel:cy wln:wa wol:wo xho:xh yid:yi yor:yo zha:za zho:zh zul:zu
""".split())


@dataclass(frozen=True)
class LanguageModel:
    """log P(trigram bucket | language), one column per language; the last one is
    ``UNKNOWN``, for which all trigrams are equally likely."""

    languages: tuple[str, ...]
    table: np.ndarray

    def log_likelihood(self, block: Block) -> np.ndarray:
        """One row per document.  Overlapping trigrams repeat each other's
        evidence, so their sum is divided by three; without letters it is 0."""
        bucket, doc = _trigrams(block, len(self.table))
        return np.stack([per_document(self.table[bucket, k], doc, block.size)
                         for k in range(len(self.languages))], 1) / 3


def _trigrams(block: Block, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[block.data].astype(np.uint64)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letter = (data >= 128) | ((data >= ord("a")) & (data <= ord("z")))
    code = np.where(letter, data, np.uint64(32))
    doc = np.repeat(np.arange(block.size), np.diff(block.offsets))
    at = np.flatnonzero(letter[1:-1] & (doc[2:] == doc[:-2]))
    gram = code[at] << np.uint64(16) | code[at + 1] << np.uint64(8) | code[at + 2]
    return (mix(gram) % np.uint64(buckets)).astype(np.int64), doc[at]


def fit_languages(docs: DataFrame, declared: str = "lang", text: str = "text", rows: int = 4000,
                  buckets: int = 1 << 15) -> LanguageModel:
    """Learn the trigram frequencies of every language that a text of 20 characters
    or more declares, however rare it is.

    All distinct texts of a language are used, or about ``rows`` of them where it
    has more (those with the lowest hashes), always from beginning to end.
    """
    usable = docs.select(_code(declared).alias("code"), F.col(f"`{text}`").cast("string").alias("text")).where(
        "code IS NOT NULL AND length(text) >= 20")
    usable = usable.withColumn("h", F.xxhash64("text"))
    # Count on the hashes alone, so that only the sample's texts travel.
    sizes = usable.select("code", "h").distinct().groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    # One row per language: a bounded side.
    sample = usable.join(F.broadcast(sizes), "code").where(F.col("h") / F.lit(2.0**64) + 0.5 <= rows / F.col("n"))
    found = sample.dropDuplicates(["h", "code"]).select("code", "text").mapInArrow(
        lambda b: _histogram(b, buckets), "code string, bucket int, n long").groupBy("code", "bucket").agg(
        F.sum("n").alias("n")).toArrow()
    languages, at = np.unique(np.array(found["code"].to_pylist(), str), return_inverse=True)
    counts = np.full((buckets, len(languages) + 1), 0.5)
    counts[found["bucket"].to_numpy(), at] += found["n"].to_numpy()
    return LanguageModel((*languages.tolist(), UNKNOWN), np.log(counts / counts.sum(0)))


def _histogram(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Number of trigrams by language and bucket, for each block of texts."""
    for batch in batches:
        for row, block in blocks(batch.column(1)):
            codes = batch.column(0).slice(row, block.size).dictionary_encode()
            bucket, doc = _trigrams(block, buckets)
            cell, n = np.unique(codes.indices.to_numpy()[doc].astype(np.int64) * buckets + bucket, return_counts=True)
            yield pa.RecordBatch.from_arrays([codes.dictionary.take(pa.array(cell // buckets)), pa.array(
                (cell % buckets).astype(np.int32)), pa.array(n)], names=["code", "bucket", "n"])


def identify_languages(docs: DataFrame, model: LanguageModel, declared: Column | None = None,
                       suffix: Column | None = None, host: Column | None = None, text: str = "text",
                       keep: list[str] | None = None, strength: float = 5.0) -> DataFrame:
    """``docs`` with ``language`` and ``confidence`` (its posterior probability).

    ``declared``, ``suffix`` and ``host`` are expressions over ``docs``; a missing
    or NULL one adds no evidence.  ``strength`` is the number of pages that the
    next wider level of the hierarchy counts for.  A text without letters is
    judged by the rest alone.
    """
    names = {"__declared": declared, "__suffix": suffix, "__host": host}
    kept = [c for c in (keep or docs.columns) if c not in ("language", "confidence")]
    raw = docs.withColumns({k: (F.lit(None) if v is None else v).cast("string") for k, v in names.items()})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(columns: list[str]) -> DataFrame:
        return annotate(raw, [StructField("__text_ll", ArrayType(DoubleType()))],
                        lambda b: [pa.array(list(shared.value.log_likelihood(b)), pa.list_(pa.float64()))],
                        text, columns)

    k = len(model.languages)
    best = F.array_position("__text_ll", F.array_max("__text_ll")) - 1
    seen = stored(scored(list(names)).where(F.array_max("__text_ll") < 0).groupBy(*names, best.alias("l")).agg(
        F.count(F.lit(1)).alias("n")), "language-counts")
    total = {r["l"]: r["n"] for r in seen.groupBy("l").agg(F.sum("n").alias("n")).collect()}
    overall = [(total.get(i, 0) + 1) / (sum(total.values()) + k) for i in range(k)]

    def mixed(key: Column, name: str) -> DataFrame:
        cells = [F.coalesce(F.sum(F.when(F.col("l") == i, F.col("n"))), F.lit(0)).cast("double") for i in range(k)]
        return seen.select(key.alias(name), "l", "n").where(F.col(name).isNotNull()).groupBy(name).agg(
            F.array(*cells).alias("c"))

    prior = F.array(*[F.lit(p) for p in overall])
    smooth = lambda counts, wider: F.transform(F.arrays_zip(counts.alias("a"), wider.alias("b")), lambda x: (
        x["a"] + strength * x["b"]) / (F.aggregate(counts, F.lit(0.0), lambda s, v: s + v) + strength))
    domain = mixed(_domain(F.col("__host")), "__domain").select("__domain", smooth(F.col("c"), prior).alias("d"))
    hosts = mixed(F.col("__host"), "__host").withColumn("__domain", _domain(F.col("__host"))).join(
        domain, "__domain").select("__host", smooth(F.col("c"), F.col("d")).alias("__prior"))
    # P(value | language) is, up to a factor, P(language | value) / P(language).
    lift = lambda name, to: mixed(F.col(name), name).select(name, F.transform(F.arrays_zip(
        smooth(F.col("c"), prior).alias("a"), prior.alias("b")), lambda x: x["a"] / x["b"]).alias(to))
    out = scored([*kept, *names])
    for table, key in ((hosts, "__host"), (lift("__declared", "__by_declared"), "__declared"),
                       (lift("__suffix", "__by_suffix"), "__suffix")):
        out = out.join(stored(table, "language-evidence"), key, "left")
    part = lambda name, i, default: F.log(F.coalesce(F.get(F.col(name), F.lit(i)), F.lit(default)))
    score = F.array(*[F.get("__text_ll", F.lit(i)) + part("__prior", i, overall[i]) + part("__by_declared", i, 1.0)
                      + part("__by_suffix", i, 1.0) for i in range(k)])
    out = out.withColumn("__score", score).withColumn("__top", F.array_max("__score"))
    share = F.aggregate("__score", F.lit(0.0), lambda s, v: s + F.exp(v - F.col("__top")))
    codes = F.array(*[F.lit(c) for c in model.languages])
    return out.select(*[F.col(f"`{c}`") for c in kept],
                      F.get(codes, (F.array_position("__score", F.col("__top")) - 1).cast("int")).alias("language"),
                      (1 / share).alias("confidence"))


def in_known_language(min_confidence: float = 0.5) -> Column:
    """Whether ``identify_languages`` found a known language with enough confidence."""
    return (F.col("language") != UNKNOWN) & (F.col("confidence") >= min_confidence)


def page_parts(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with ``text`` (markup removed), ``declared`` (language
    of the html tag), ``host`` and ``suffix`` of the address."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    some = lambda c: F.when(c != "", c)
    return pages.withColumns({
        "text": text, "host": some(host), "suffix": some(F.regexp_extract(host, r"\.([^.]+)$", 1)),
        "declared": some(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})(?![a-z])", 1)))})


def _code(column: str) -> Column:
    """Language code of two letters, or of three where there is no shorter one; NULL if none is given."""
    code = F.lower(F.regexp_extract(F.col(f"`{column}`").cast("string"), r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1))
    short = F.create_map(*[F.lit(c) for pair in SHORT_CODES.items() for c in pair])
    return F.when(~code.isin("", *NO_LANGUAGE), F.coalesce(F.try_element_at(short, code), code))


def _domain(host: Column) -> Column:
    """The last two labels of a host name, or the whole name if it has fewer."""
    return F.coalesce(F.substring_index(host, ".", -2), host)
