"""Quality rules: text statistics, and perplexity bands of a character n-gram model.

For each language, Spark counts the character n-grams of all texts in the corpus,
and the counts are smoothed by the modified Kneser-Ney method. The history of a
character runs across word borders, so the order of words counts. Only the first characters of a word
depend on the word before, and on its last characters alone, so a task scores the rest of each distinct
word once a part of a batch, and each distinct border too. The model
is kept as a sorted array of 64-bit n-gram hashes with their probabilities and back-off weights, 16 bytes
an entry. It has an entry for every n-gram counted; at that width, n-grams hardly ever share a hash, and unseen ones
hardly ever meet one.

A text far less likely than others of its language is garbled or not in that
language. One far more likely is made of very few words. Both bounds are
set from the language's own texts: the median log perplexity, less or more so many
typical deviations.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import parts
from martkit.llm.encoding import forget_words
from martkit.session import new_work_dir

ORDER = 5
#: Typical deviations from a language's median log perplexity that a text may lie above or below.
#: Of labelled texts that pass the base rules, 3 takes out about half of the bad ones and a fiftieth of the good ones.
WIDTH = 3.0
#: Short texts deviate more by chance: a text of so many words may lie 1.4 times as far off.
SHORT = 60
#: A language's typical deviation counts as this much at least.
LEAST_DEVIATION = 0.02
#: Grams counted in one task before they are handed to Spark.
MOST_COUNTED = 500_000
#: Word borders whose n-grams are counted at once.
MOST_BORDERS = 50_000
#: Bytes of text worked on at once: texts that share their words' and borders' scores.
PART_BYTES = 6 << 20
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Fixed odd multipliers, one for each place in an n-gram or a window.
PLACES = np.random.default_rng(7).integers(1, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: So many characters at a word's start have a history that reaches into the word before; ``EMPTY`` fills free places.
REACH, EMPTY = ORDER - 2, "\n"
#: The packed ends of what stands before a text.
START = np.full((2, 1), ord(EMPTY) * ((1 << 42) + (1 << 21) + 1), np.uint64)
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _cells(points: np.ndarray, lang: str) -> np.ndarray:
    """The hash of each row of characters."""
    order = points.shape[1]
    salt = np.uint64((zlib.crc32(lang.encode()) << 31) + order * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    sums = sum(points[:, k] * PLACES[order - 1 - k] for k in range(order))
    return (sums + salt) * PLACES[7]


def _points(text: str, width: int) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(-1, width).astype(np.uint64)


def gram_cells(langs: list[str], grams: list[str]) -> np.ndarray:
    """The hash of each n-gram in its language."""
    out, alike = np.zeros(len(grams), np.uint64), defaultdict(list)
    for i, (lang, gram) in enumerate(zip(langs, grams, strict=True)):
        alike[lang, len(gram)].append(i)
    for (lang, order), at in alike.items():
        out[at] = _cells(_points("".join(grams[i] for i in at), order), lang)
    return out


def _words(texts: pa.Array) -> tuple[list[np.ndarray], list[str]]:
    """The words of each text as numbers from 1, and the distinct words; 0 stands for the start of a text."""
    trimmed = pc.ascii_trim_whitespace(texts.fill_null(""))
    split = pc.ascii_split_whitespace(trimmed)
    sizes = np.where(pc.equal(trimmed, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(split).to_numpy())
    words = split.flatten()
    words = words.filter(pc.not_equal(words, "")).dictionary_encode()
    return np.split(words.indices.to_numpy().astype(np.int64) + 1, np.cumsum(sizes)[:-1])[:len(texts)], words.dictionary.to_pylist()


def _packed(texts: list[str]) -> np.ndarray:
    points = _points("".join(texts), REACH)
    return points[:, 0] << np.uint64(42) | points[:, 1] << np.uint64(21) | points[:, 2]


def _ends(words: list[str]) -> np.ndarray:
    """Each word's last and first ``REACH`` characters, packed. No word has a line break, so one fills free places."""
    return np.stack([_packed([f"{EMPTY} {w}"[-REACH:] for w in words]), _packed([f"{w} {EMPTY}"[:REACH] for w in words])])


def _borders(ends: np.ndarray, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters around each distinct word border, which border stands before each word, and how often each occurs.

    ``_across`` takes the n-grams from the characters.
    """
    words, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
    before = np.roll(words, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    tails, heads = ends[0][before], ends[1][words]
    # A word of one character leaves room for the last one of the word before it.
    short = np.flatnonzero((tails >> np.uint64(42) == ord(EMPTY)) & (before > 0))
    tails[short] = tails[short] & np.uint64((1 << 42) - 1) | ends[0][before[short - 1]] << np.uint64(42) & np.uint64((1 << 63) - 1)
    _, first, which, counts = np.unique(tails * PLACES[0] + heads * PLACES[1], return_index=True, return_inverse=True, return_counts=True)
    points = np.full((len(first), 2 * REACH + 1), ord(" "), np.uint32)
    for k in range(REACH):
        shift = np.uint64(42 - 21 * k)
        for packed, column in ((tails, k), (heads, REACH + 1 + k)):
            points[:, column] = packed[first] >> shift & np.uint64((1 << 21) - 1)
    return points, which, counts


def _across(points: np.ndarray) -> np.ndarray:
    """The ``REACH`` n-grams across each border; where a word is too short for one, its last character is ``EMPTY``."""
    return np.lib.stride_tricks.sliding_window_view(points.astype(np.uint64), ORDER, 1).reshape(-1, ORDER)


def _inside(words: list[str], times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams that lie in a word and the spaces beside it, and how often each word occurs."""
    points = _points(f" {' '.join(words)} ", 1)[:, 0].astype(np.uint32)
    if len(points) < ORDER:
        return np.zeros((0, ORDER), np.uint32), np.zeros(0, np.int64)
    windows, space = np.lib.stride_tricks.sliding_window_view(points, ORDER), points == ord(" ")
    at = np.flatnonzero(~np.lib.stride_tricks.sliding_window_view(space, ORDER)[:, 1:-1].any(1))
    return windows[at], times[np.cumsum(space)[at + 1] - 1]


def _summed(windows: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram among the rows once, and how often it occurs: 28 bytes an n-gram, a tenth of what a dictionary takes."""
    hashes = sum(windows[:, k].astype(np.uint64) * PLACES[k] for k in range(ORDER))
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.concatenate([np.ones(len(hashes[:1]), bool), hashes[1:] != hashes[:-1]]))
    return windows[order[starts]].astype(np.uint32), np.add.reduceat(times[order], starts)


def _strings(points: np.ndarray) -> pa.Array:
    """The text of each row of characters."""
    sizes = 1 + sum((points >= least).sum(1) for least in (0x80, 0x800, 0x10000))
    ends = np.concatenate([[0], np.cumsum(sizes + points.shape[1] - 1)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(points), pa.py_buffer(ends), pa.py_buffer(points.astype("<u4").tobytes().decode("utf-32-le").encode()))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, each character with the ``ORDER - 1`` before it."""
    forget_words()
    counts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

    def pending() -> int:
        return sum(len(grams) for own in counts.values() for grams, _ in own)

    def counted() -> Iterator[pa.RecordBatch]:
        while counts:
            lang, own = counts.popitem()
            grams, times = _summed(*map(np.concatenate, zip(*own)))
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(grams)), _strings(grams), pa.array(times)], names=["lang", "gram", "n"])

    for batch in parts(batches):
        langs = batch["lang"].fill_null("")
        for lang in langs.unique().to_pylist():
            found, words = _words(batch["text"].filter(pc.equal(langs, lang)))
            if not words:
                continue
            # The start of a text is a known history.
            start = np.array([[ord(EMPTY)] * (ORDER - 1) + [ord(" ")]], np.uint32), np.array([sum(len(x) > 0 for x in found)])
            own = counts[lang]
            own += [start, _summed(*_inside(words, np.bincount(np.concatenate(found))[1:]))]
            borders, _, times = _borders(np.hstack([START, _ends(words)]), found)
            for i in range(0, len(borders), MOST_BORDERS):
                windows = _across(borders[i:i + MOST_BORDERS])
                real = windows[:, -1] != ord(EMPTY)
                own.append(_summed(windows[real], np.repeat(times[i:i + MOST_BORDERS], REACH)[real]))
        if pending() > MOST_COUNTED * 3 // 2:
            for own in counts.values():
                own[:] = [_summed(*map(np.concatenate, zip(*own)))]
            if pending() > MOST_COUNTED:
                yield from counted()
    yield from counted()


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each n-gram of ``ORDER`` characters occurs in each language, with one space between words."""
    return (docs.select("lang", "text").mapInArrow(_count_grams, "lang string, gram string, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _suffixes(rows: DataFrame) -> DataFrame:
    """A row for each ending of each n-gram, itself included: ``ending``."""
    return rows.withColumn("ending", F.explode(F.expr(
        "transform(sequence(1, length(gram)), k -> substring(gram, k))")))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Log probability and back-off weight of every n-gram: ``lang, gram, n, log_p, backoff``.

    ``counts`` is what ``count_grams`` returns. An n-gram shorter than
    ``ORDER`` counts as often as there are different characters before it.
    """
    folder, read = new_work_dir(counts.sparkSession, "perplexity"), counts.sparkSession.read.parquet
    _suffixes(counts).groupBy("lang", F.col("ending").alias("gram")).agg(F.sum("n").alias("n")).write.parquet(f"{folder}/seen")
    seen = read(f"{folder}/seen")
    before = seen.where("length(gram) > 1").groupBy("lang", F.expr("substring(gram, 2)").alias("gram")).agg(
        F.count("*").alias("different"))
    counted = seen.join(before, ["lang", "gram"], "left").select(
        "lang", "gram", F.length("gram").alias("size"), F.expr("left(gram, length(gram) - 1)").alias("context"),
        F.expr(f"if(length(gram) = {ORDER}, n, different)").alias("n"))
    counted.write.parquet(f"{folder}/counted")
    counted = read(f"{folder}/counted")

    repeats = [F.count_if(F.col("n") == k).cast("double").alias(f"n{k}") for k in (1, 2, 3, 4)]
    discounts = counted.groupBy("lang", "size").agg(*repeats).withColumn("y", F.expr("n1 / nullif(n1 + 2 * n2, 0)")).select(
        "lang", "size", *[F.expr(f"least({k} - 0.1, greatest(0.1, coalesce({k} - {k + 1} * y * n{k + 1} / nullif(n{k}, 0), 0.5)))")
                          .alias(f"d{k}") for k in (1, 2, 3)])
    counted = counted.join(discounts, ["lang", "size"]).withColumn(
        "discount", F.expr("case n when 1 then d1 when 2 then d2 else d3 end"))
    contexts = counted.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("discount").alias("freed"),
                                                      F.count("*").alias("characters"))
    counted.join(contexts, ["lang", "context"]).select(
        "lang", "gram", "size", "context", "n", ((F.col("n") - F.col("discount")) / F.col("total")).alias("own"),
        (F.col("freed") / F.col("total")).alias("weight"), "characters").write.parquet(f"{folder}/shares")
    shares = read(f"{folder}/shares")

    # An n-gram's probability adds up along its endings, the shortest first. What is left
    # there goes to all characters alike, with room for one not seen.
    parts = shares.select("lang", F.col("gram").alias("ending"), "size", "own", "weight", "characters")
    added = _suffixes(shares.select("lang", "gram", "n")).join(parts, ["lang", "ending"]).groupBy("lang", "gram").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("size", "own", "weight", "characters"))).alias("parts"))
    backoffs = shares.where("context != ''").groupBy("lang", F.col("context").alias("gram")).agg(
        F.log(F.first("weight")).alias("backoff"))
    return added.join(backoffs, ["lang", "gram"], "left").select("lang", "gram", "n", F.expr(
        "log(aggregate(parts, 1D / (parts[0].characters + 1), (p, x) -> x.own + x.weight * p))").alias("log_p"),
        F.coalesce("backoff", F.lit(0.0)).alias("backoff"))


class CharacterModel:
    """Scores texts by language from sorted n-gram hashes."""

    def __init__(self, cells: np.ndarray, log_p: np.ndarray, backoff: np.ndarray):
        self.cells, self.log_p, self.backoff = cells, log_p, backoff

    def score(self, lang: str, texts: list[str]) -> np.ndarray:
        """Log probability of each text, the end of its last word included."""
        return self.text_scores(lang, pa.array(texts, pa.string()))[1]

    def _log_p(self, lang: str, windows: np.ndarray) -> np.ndarray:
        """Log probability of each row's last character after the others."""
        out, left = np.zeros(len(windows)), np.arange(len(windows))
        for start in range(ORDER):
            found, entry = self._find(_cells(windows[left, start:], lang))
            out[left[found]] += self.log_p[entry[found]]
            left = left[~found]
            if start < ORDER - 1:
                found, entry = self._find(_cells(windows[left, start:-1], lang))
                out[left[found]] += self.backoff[entry[found]]
        out[left] += np.log(1e-6)
        return out

    def _find(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.cells):
            return np.zeros(len(cells), bool), np.zeros(len(cells), int)
        order = np.argsort(cells)  # in order, neighbouring searches read the same part of the model
        entry = np.empty(len(cells), np.int64)
        entry[order] = np.minimum(np.searchsorted(self.cells, cells[order]), len(self.cells) - 1)
        return self.cells[entry] == cells, entry

    def _inner(self, lang: str, words: list[str]) -> np.ndarray:
        """Log probability of each word from the character on whose history lies in the word."""
        points, lengths = _points(f" {' '.join(words)} ", 1)[:, 0], np.array([len(w) + 1 for w in words])
        word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(word)) - (np.cumsum(lengths) - lengths)[word]
        at = np.flatnonzero(place >= REACH)
        windows = points[at[:, None] + np.arange(-REACH, 2)]
        return np.bincount(word[at], self._log_p(lang, windows), len(words))

    def text_scores(self, lang: str, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Numbers that stand for the words of each text, and each text's log probability."""
        found, words = _words(texts)
        if not words:
            return found, np.zeros(len(found))
        inner = np.concatenate([[0.0], *(self._inner(lang, words[i:i + 20_000]) for i in range(0, len(words), 20_000))])
        ends = np.hstack([START, _ends(words)])
        borders, which, _ = _borders(ends, found)
        across = np.zeros(len(borders))
        for i in range(0, len(borders), 30_000):
            windows = _across(borders[i:i + 30_000])
            real = np.flatnonzero(windows[:, -1] != ord(EMPTY))
            across[i:i + 30_000] = np.bincount(real // REACH, self._log_p(lang, windows[real]), len(windows) // REACH)
        text = np.repeat(np.arange(len(found)), [len(x) for x in found])
        return found, np.bincount(text, inner[np.concatenate(found)] + across[which], len(found))


def fit(docs: DataFrame) -> CharacterModel:
    """Count all of ``docs`` (``lang``, ``text``) and build the model."""
    @F.arrow_udf("long")
    def cell(langs: pa.Array, grams: pa.Array) -> pa.Array:
        return pa.array(gram_cells(langs.to_pylist(), grams.to_pylist()).view(np.int64))

    rows = kneser_ney(count_grams(docs)).select(
        cell("lang", "gram").alias("cell"), F.col("log_p").cast("float"), F.col("backoff").cast("float")).toArrow()
    cells = rows["cell"].to_numpy().view(np.uint64)
    order = np.argsort(cells)
    return CharacterModel(cells[order], rows["log_p"].to_numpy()[order], rows["backoff"].to_numpy()[order])


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more."""
    if len(words) <= WINDOW:
        return 0
    n = len(words) - WINDOW + 1
    windows = sum(words[k:k + n].astype(np.uint64) * PLACES[k] for k in range(WINDOW))
    order = np.argsort(windows, kind="stable")
    same = np.flatnonzero(np.diff(windows[order]) == 0)
    if not len(same):
        return 0
    inside = np.zeros(len(words), bool)
    first = np.union1d(order[same], order[same + 1])
    for k in range(WINDOW):
        inside[first + k] = True
    return int(inside.sum())


def with_statistics(docs: DataFrame, model: CharacterModel, name: str = "quality") -> DataFrame:
    """Add a struct column ``name``: the word, symbol and repetition counts, and ``log_perplexity``.

    Words are runs of characters other than space and U+0009 to U+000D. A text
    without words, or a missing one, has zeros and no perplexity; a missing
    language is a language of its own. An existing column ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(f"struct<{STATISTICS.replace(' long', ': long')}, log_perplexity: double>")
    def statistics(langs: pa.Array, texts: pa.Array) -> pa.Array:
        forget_words()
        batch = pa.RecordBatch.from_arrays([langs, texts], ["lang", "text"])
        return pa.concat_arrays([measured(part["lang"], part["text"]) for part in parts([batch], PART_BYTES)])

    def measured(langs: pa.Array, texts: pa.Array) -> pa.Array:
        langs, texts = langs.fill_null(""), texts.fill_null("")
        strings, rows = texts.to_pylist(), [()] * len(texts)
        for lang in langs.unique().to_pylist():
            own = pc.equal(langs, lang)
            at = np.flatnonzero(own.to_numpy(zero_copy_only=False)).tolist()
            found, scores = shared.value.text_scores(lang, texts.filter(own))
            for i, words, log_p in zip(at, found, scores.tolist(), strict=True):
                text = strings[i]
                chars = len(text) - sum(map(text.count, SPACES))
                lines = [x for x in text.split("\n") if x.strip(SPACES)]
                rows[i] = (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
                           repeated_words(words),
                           -log_p / (chars + len(words)) if len(words) else None)
        return pa.StructArray.from_arrays(
            [pa.array([r[k] for r in rows], pa.float64() if k == 5 else pa.int64()) for k in range(6)],
            [*(x.split()[0] for x in STATISTICS.split(", ")), "log_perplexity"])

    return docs.withColumn(name, statistics("lang", "text"))


def base_failed(quality: str = "quality") -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return F.expr(f"{quality}.n_words < 10 or 100 * {quality}.n_repeat_words > 20 * {quality}.n_words")


def language_bands(measured: DataFrame, width: float = WIDTH) -> dict[str, tuple[float, float]]:
    """Each language's middle log perplexity and how far a long text may lie above or below it.

    Taken from all texts that pass the base rules.

    ``measured`` has ``lang``, ``log_perplexity`` and ``base_failed``. Only a row per language is collected.
    Both medians are summed up in each task before the shuffle, so a common language is no burden.
    """
    lang = F.coalesce("lang", F.lit("")).alias("lang")
    fair = measured.where("not base_failed and log_perplexity is not null").select(lang, F.col("log_perplexity").alias("x"))

    def medians(x: Column) -> dict[str, float]:
        return {r.lang: r.m for r in fair.groupBy("lang").agg(F.percentile_approx(x, 0.5, 10_000).alias("m")).collect()}

    if not (middles := medians(F.col("x"))):
        return {}
    middle = F.element_at(F.create_map(*[F.lit(v) for item in middles.items() for v in item]), F.col("lang"))
    return {of: (middles[of], width * max(1.4826 * off, LEAST_DEVIATION)) for of, off in medians(F.abs(F.col("x") - middle)).items()}


def in_band(bands: dict[str, tuple[float, float]], lang: str, log_perplexity: str, n_words: str) -> Column:
    """Whether a text's log perplexity lies in its language's band; true where either is missing.

    The band is wider for short texts, whose words say less about their language.
    """
    if not bands:
        return F.lit(True)
    table = F.create_map(*[F.lit(x) for of, (middle, reach) in bands.items() for x in (of, f"{middle!r} {reach!r}")])
    band = F.split(F.element_at(table, F.coalesce(F.col(lang), F.lit(""))), " ").cast("array<double>")
    allowed = band[1] * F.sqrt(1 + SHORT / F.col(n_words))
    return F.coalesce(F.abs(F.col(log_perplexity) - band[0]) <= allowed, F.lit(True))
