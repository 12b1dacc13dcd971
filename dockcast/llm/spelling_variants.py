"""Spelling variants: words that differ from a much more frequent one by a single code point.

The letters of a word, repeats counted, are a binary vector; words one edit apart differ in at most
two of its places. Dealing the letters into four parts therefore leaves at least two parts equal, so
every choice of two parts is a signature, and near words share one exactly. An edit also leaves one
half of the word as it is: the half and the shorter word's length go into the signature, which keeps
common syllables from filling one group. Signatures are joined on equality, and the pairs that
come out are verified by edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.common import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
_BETWEEN = re.compile("[^A-Za-zÀ-ÿ]")
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A word counts as a variant of one at least so many times as frequent.
TIMES = 2
PARTS = 4
#: Characters of a text that are split at once, and different words a task counts before it sends them on.
SLICE = 1 << 20
GATHERED = 1 << 18


def slices(text: str | None) -> Iterator[str]:
    """A text with A-Z lower-cased, in parts of about ``SLICE`` characters, cut where no word is."""
    text = (text or "").encode().lower().decode()
    start = 0
    while start < len(text):
        gap = _BETWEEN.search(text, start + SLICE)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) for every run of Latin letters in all texts, with A-Z lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for part in slices(text.as_py()):
                    counts.update(RUN.findall(part))
                if len(counts) >= GATHERED:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    return docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _signed(words: DataFrame) -> DataFrame:
    """(key, longer, word, n) for each signature of each word; ``longer`` says that it is to meet
    words one letter shorter."""
    choices = list(combinations(range(PARTS), 2))
    many = 2 * len(choices)
    place = F.col("place") % many
    chosen = lambda end: F.col("parts")[F.array(*[F.lit(choice[end]) for choice in choices])[F.floor(place / 2).cast("int")]]
    longer = F.col("place") >= many
    length = F.char_length("word") - longer.cast("int")
    half = F.floor(length / 2).cast("int")
    kept = F.when(place % 2 == 0, F.left("word", half)).otherwise(F.right("word", half))
    placed = words.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 * many - 1))).alias("place"))
    return placed.select(F.xxhash64(place, length, kept, chosen(0), chosen(1)).alias("key"), longer.alias("longer"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two words one insertion, deletion or replacement apart, both
    ways. ``words`` has word (each once) and n."""
    letters = lambda part: F.array_join(F.array_sort(F.filter(F.split("word", ""), lambda c: F.ascii(c) % PARTS == part)), "")
    signed = _signed(stored(words.select("word", "n", F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), letters).alias("parts")), "words"))
    a, b = signed.where("not longer").alias("a"), signed.alias("b")
    met = a.join(b.hint("merge"), "key").where(F.col("b.longer") | (F.col("a.word") < F.col("b.word")))
    near = met.where(F.levenshtein("a.word", "b.word", 1) == 1).select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return near.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` ends. Forms grow in frequency, so there are no circles;
    each step doubles the way that is known."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = stored(ways.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if ways.where("moved").isEmpty():
            return ways.drop("moved")
        ways = ways.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word of at least five letters that occurs three times or more: ``word``, ``form``
    (the most frequent near word, if at least twice as frequent; of equals the first in code-point
    order), ``root`` (where forms lead in the end; the word itself without one), ``n``, ``n_near``
    (the number of near words) and ``form_n``.

    Null and empty texts have no words, repeated rows count each time, and an empty table gives no
    rows.
    """
    words = stored(word_counts(docs, text_col).where((F.char_length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)), "counts")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    by_word = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = F.col("best.form_n") >= TIMES * F.col("n")
    known = stored(by_word.select("word", "n_near", F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, F.col("best.form_n")).alias("form_n")), "forms")
    rooted = known.join(_roots(known.where("form is not null")), "word", "left")
    return words.join(rooted, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
