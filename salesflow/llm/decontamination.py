"""Benchmark decontamination by template canonicalisation.

A benchmark question that was given other numbers, names or units is still that
question. Numbers, names in running text and units of measurement become typed
placeholders. Capitals tell names apart, and a copy may have others, so words are also
read as they are, and with numbers and units alone replaced. Word problems often begin
sentences with a name, so every capitalised word is read as one, too. In each reading runs of five words are hashed and joined between
documents and benchmark items. Matches with the same offset between document and item
belong together; along them each slot of the item must have been filled consistently,
one value for one value, or only what stands there word for word counts. Neighbouring
offsets are put together as far as their values agree, so a question with parallel
clauses, which also matches itself a clause further on, is not taken for a mixture.

Items that consist of too few words, or of hardly more than numbers and names, have no
form of their own. They are found where all their words stand in a row as they are.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.diagonals import merge_near_diagonals, word_places
from salesflow.session import written

WINDOW = 5
#: A leak is a passage of this many words, or nearly all of a shorter item.
LEAK_WORDS = 13
SHORT_ITEM_SHARE = 0.8
#: Words of a window that must be no placeholders.
PLAIN_WORDS = 2
#: Windows with so many plain words that an item needs to be known by its form.
TELLING_WINDOWS = 2
#: Words by which parts of one leaked passage may be shifted against each other.
DRIFT = 8
#: Words by which the parts of a passage just long enough to count may be shifted in all.
REACH = DRIFT * (LEAK_WORDS - WINDOW)
#: Benchmark windows sent to all executors at a time; a larger benchmark takes several passes over the documents.
SENT_WINDOWS = 200_000

#: Units of measurement and money.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l liter liters "
    "litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros usd eur gbp percent degrees celsius fahrenheit kmh mph"
).split()
#: What stands between words.
_BETWEEN = r"\x00\x03-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF\u2010-\u2027\u3000-\u303F\uFF00-\uFF0F\uFF1A-\uFF20\uFF3B-\uFF40\uFF5B-\uFF65"
#: Characters of scripts written without spaces (as ranges, which are far quicker than script names); each is a word, and two count as one towards a leak.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
#: Signs of arithmetic between numbers.
_SIGN = r"(?<=[0-9)] ?)[-+*/^=\u00D7\u00F7\u2212](?= ?[0-9(])"
#: Stands before a name, and for a separator inside a number, so that neither splits.
_MARK = "\u0002"
#: Stands before a capitalised word that may be a name or just begin a sentence.
_CAPITAL = "\u0001"


def marked_words(text: Column) -> Column:
    """Words of a text in lower case; capitalised ones begin with a mark and numbers are single words.

    A capitalised word counts as a name if it follows another word or a comma. At the
    start of a sentence it has a mark of its own.
    """
    name, inside_number = r"(?<=[\p{Ll}\p{N},;][ \n])(\p{Lu})(?=\p{Ll})", r"(?<=[0-9])[.,:/](?=[0-9])"
    marked = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _MARK + _CAPITAL, "  "), f"{name}|{inside_number}", f"{_MARK}$1")
    marked = F.regexp_replace(marked, rf"(\p{{Lu}})(?=\p{{Ll}})(?<![\p{{L}}\p{{N}}{_MARK}]\p{{Lu}})", f"{_CAPITAL}$1")
    return F.array_remove(F.split(F.regexp_replace(F.lower(marked), f"[\\u0E00-\\x{{3FFFF}}&&[{_UNSPACED}]]", " $0 "), f"[{_BETWEEN}]+"), "")


def literal_words(text: Column) -> Column:
    """Words of a text in lower case, signs of arithmetic included."""
    word = f"{_SIGN}|[0-9]+(?:[.,:][0-9]+)+|[{_UNSPACED}]|[^{_BETWEEN}{_UNSPACED}]+"
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(word), F.lit(0))


def plain(word: Column) -> Column:
    """A marked word without its mark."""
    return F.when(word < "\u0003", F.substring(word, 2, 1 << 30)).otherwise(word)


def valued(word: Column) -> Column:
    """The placeholder of a number or unit, or else the plain word."""
    return F.when(word.between("0", "9\uffff"), "<number>").when(plain(word).isin(UNITS), "<unit>").otherwise(plain(word))


def form(word: Column) -> Column:
    """The placeholder of a marked word, or the word itself."""
    return F.when(F.startswith(word, F.lit(_MARK)), "<name>").otherwise(valued(word))


def capital_form(word: Column) -> Column:
    """As ``form``, with every capitalised word a name."""
    return F.when(word < "\u0003", "<name>").otherwise(valued(word))


#: Ways to read a word; a window matches in any of them. The last takes the most words for placeholders.
READINGS = (plain, valued, form, capital_form)


def _window_hashes(rows: DataFrame) -> DataFrame:
    """Adds ``at`` and ``windows``, one row for each run of five words of ``words``, hashed in each reading."""
    hashes = lambda reading: F.transform("words", lambda w: F.xxhash64(reading(w)))
    read = [f"{reading.__name__}_hashes" for reading in READINGS]
    hashed = rows.withColumns({name: hashes(reading) for name, reading in zip(read, READINGS)})
    places = hashed.withColumn("at", word_places("words", WINDOW))
    return places.withColumn("windows", F.array(*(F.xxhash64(*(F.get(name, F.col("at") + i) for i in range(WINDOW))) for name in read))).drop(*read)


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """Windows of the items known by their form, with their words and the number of those that have enough plain words.

    Windows with fewer plain words are there as they are read word for word only.
    """
    unspaced = F.size(F.filter("words", lambda w: w.rlike(f"^[{_UNSPACED}]$")))
    items = items.select("item_id", "words").distinct().where(F.size("words") >= WINDOW).withColumns({
        "n_words": F.size("words"), "leak_words": F.when(2 * unspaced > F.size("words"), 2 * LEAK_WORDS).otherwise(LEAK_WORDS)})
    windows = _window_hashes(items).withColumn("slots", F.slice("words", F.col("at") + 1, WINDOW))
    plain_words = lambda reading: F.size(F.filter("slots", lambda w: ~F.startswith(reading(w), F.lit("<"))))
    telling = plain_words(form) >= PLAIN_WORDS
    windows = windows.withColumn("windows", F.when(plain_words(capital_form) >= PLAIN_WORDS, F.col("windows")).otherwise(F.slice("windows", 1, len(READINGS) - 1)))
    windows = windows.select("item_id", F.xxhash64("words").alias("item_key"), "n_words", "leak_words", F.col("at").alias("item_at"), "windows", "slots", telling.alias("telling"))
    # bounded by the length of an item
    windows = windows.withColumn("n_windows", F.count_if("telling").over(Window.partitionBy("item_id", "item_key"))).where(F.col("n_windows") >= TELLING_WINDOWS)
    window = F.explode(F.array_distinct(F.when(F.col("telling"), F.col("windows")).otherwise(F.slice("windows", 1, 1))))
    return written(windows.withColumn("window", window).drop("windows", "telling"), "benchmark-windows")


def _sent(places: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """``places`` joined to ``items``, which all executors get part by part."""
    passes = max(1, -(-items.count() // SENT_WINDOWS))
    parts = [items.where(F.pmod(key, F.lit(passes)) == part) for part in range(passes)]
    return functools.reduce(DataFrame.union, (places.join(F.broadcast(part), key) for part in parts))


def _whole_items(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """``doc_id, text_hash, item_id`` where a text holds all words of an item in a row; None without items."""
    items = items.select("item_id", literal_words(F.col("text")).alias("item_words")).distinct()
    items = written(items.withColumn("run", F.least(F.size("item_words"), F.lit(WINDOW))).where("run > 0"), "whole-items")
    runs = sorted(r.run for r in items.select("run").distinct().collect())  # five at most
    if not runs:
        return None
    start = lambda words, at, run: F.xxhash64(F.lit(run), *(F.get(words, at + i) for i in range(run)))
    items = items.withColumn("start", F.coalesce(*(F.when(F.col("run") == run, start("item_words", F.lit(0), run)) for run in runs)))
    places = texts.select("doc_id", "text_hash", literal_words(F.col("text")).alias("words")).withColumn("at", word_places("words", runs[0]))
    places = places.withColumn("start", F.explode(F.array(*(start("words", F.col("at"), run) for run in runs))))
    found = _sent(places, items.drop("run"), "start")
    return found.where(F.slice("words", F.col("at") + 1, F.size("item_words")) == F.col("item_words")).select("doc_id", "text_hash", "item_id")


def _one_value_each(filled: Column) -> Column:
    """Whether each slot value of an item has one value in the document; ``filled`` holds distinct pairs of them."""
    return F.size(filled) == F.size(F.array_distinct(F.transform(filled, lambda p: p["item"])))


def _agreeing_passages(along: DataFrame, by: list[str]) -> DataFrame:
    """For each diagonal, the ``places`` found on it and on those around it whose slot values agree.

    Diagonals with more matches are put in first; one that conflicts with what is there is left out.
    """
    near = Window.partitionBy(*by, "passage").orderBy("diagonal").rangeBetween(-REACH, REACH)
    one = F.struct("places", "filled")
    others = F.collect_list(F.struct((-F.size("places")).alias("rank"), "diagonal", "places", "filled")).over(near)
    merged = merge_near_diagonals(along, by, DRIFT).select(*by, one.alias("own"), others.alias("others"))

    def put_in(passage: Column, other: Column) -> Column:
        filled = F.array_union(passage["filled"], other["filled"])
        both = F.struct(F.array_union(passage["places"], other["places"]).alias("places"), filled.alias("filled"))
        return F.when(_one_value_each(filled), both).otherwise(passage)

    return merged.select(*by, F.aggregate(F.array_sort("others"), F.col("own"), put_in)["places"].alias("places"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark items found in documents: ``doc_id, text_hash, item_id, coverage``, one row for each pair.

    An item leaks if a document holds 13 of its words in a row, or four fifths of a
    shorter item, with numbers, names and units free to differ as long as each is
    replaced by the same value throughout. Items too short for that, or with hardly any
    other words, leak if a document holds all their words in a row. ``coverage`` is the
    share of the item's words found. Null texts, and items without a word, match
    nothing. Repeated rows give one row; ``text_hash`` tells apart texts that share an
    id, null ids included.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text", marked_words(F.col("text")).alias("words"))
    known = _benchmark_windows(items)
    whole = _whole_items(texts, items.withColumn("item_key", F.xxhash64("words")).join(known.select("item_key").distinct(), "item_key", "left_anti"))

    windows = _window_hashes(texts.select("doc_id", "text_hash", marked_words(F.col("text")).alias("words")))
    windows = windows.withColumn("window", F.explode(F.array_distinct("windows"))).drop("windows")
    item = ["item_id", "item_key", "n_words", "leak_words", "n_windows"]
    pairs = F.arrays_zip(F.col("slots").alias("item"), F.slice("words", F.col("at") + 1, WINDOW).alias("doc"))
    found = _sent(windows, known, "window").select(
        "doc_id", "text_hash", *item, "item_at", (F.col("at") - F.col("item_at")).alias("diagonal"), pairs.alias("pairs"))
    # Written before anything looks into the pairs: a lambda beside the join would make Spark hold
    # all windows of a document at once. The hash promises equal readings; the words confirm it.
    alike = lambda p: functools.reduce(operator.or_, (read(p["item"]) == read(p["doc"]) for read in READINGS))
    found = written(found, "benchmark-matches").where(F.forall("pairs", alike))

    by = ["doc_id", "text_hash", *item]
    slots = F.transform(F.filter("pairs", lambda p: F.startswith(capital_form(p["item"]), F.lit("<"))), lambda p: F.struct(plain(p["item"]).alias("item"), plain(p["doc"]).alias("doc")))
    literal = F.forall("pairs", lambda p: plain(p["item"]) == plain(p["doc"]))
    along = found.groupBy(*by, "diagonal").agg(
        F.collect_set("item_at").alias("places"), F.collect_set(F.when(literal, F.col("item_at"))).alias("literal"),
        F.array_distinct(F.flatten(F.collect_set(slots))).alias("filled"))
    agrees = _one_value_each(F.col("filled"))
    along = along.select(
        *by, "diagonal", F.when(agrees, F.col("places")).otherwise(F.col("literal")).alias("places"),
        F.when(agrees, F.col("filled")).otherwise(F.filter("filled", lambda p: p["item"] == p["doc"])).alias("filled"))
    passages = _agreeing_passages(along.where(F.size("places") > 0), by)
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at, at + WINDOW - 1)))))
    enough = lambda most, of: F.least(most, F.ceil(F.col(of) * SHORT_ITEM_SHARE))
    leaks = passages.withColumn("covered", covered).where(
        (F.size("places") >= enough(F.col("leak_words") - WINDOW + 1, "n_windows")) & (F.col("covered") >= enough(F.col("leak_words"), "n_words")))
    leaks = leaks.select("doc_id", "text_hash", "item_id", (F.col("covered") / F.col("n_words")).alias("coverage"))
    if whole is not None:
        leaks = leaks.union(whole.withColumn("coverage", F.lit(1.0)))
    return leaks.groupBy("doc_id", "text_hash", "item_id").agg(F.max("coverage").alias("coverage"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with ``doc_id, text``) that hold no benchmark item.

    Null and empty texts hold none and stay, as do repeated rows. All rows with a text that leaks go.
    """
    leaks = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    leaks = written(leaks, "leaked-documents")
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_id"]) & (F.xxhash64(docs["text"]) == leaks["_hash"]), "left_anti")
