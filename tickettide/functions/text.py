"""Text rules as JVM-side Column expressions.

Three different tokenizers live here on purpose (content words, classifier terms and plain
word counts); they follow different rules and must not be merged.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters Python's str.isspace() and the regex class \s accept, written as a Java
# regex character class.  Spark's trim() removes only the space and Java's \s is ASCII-only,
# so every whitespace rule below uses this class instead.
WS_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
NOT_WS_CLASS = WS_CLASS.replace("[", "[^", 1)

# Letters kept by the generator's uniqueness key: a-z, the Spanish accented vowels, u with
# diaeresis, n with tilde, digits and the plain space.
DEDUP_KEEP = "a-záéíóúüñ0-9 "
# Letters that make up a content word in token profiling.
CONTENT_LETTERS = "a-záéíóúñü"
CONTENT_MIN_LEN = 3

# Spanish stopwords dropped from content words (76 words).
SPANISH_STOPWORDS = (
    "a", "al", "algo", "ante", "antes", "aunque", "cada", "como", "con", "contra",
    "cuando", "de", "del", "desde", "despues", "después", "donde", "dos", "el",
    "ella", "ellos", "en", "entre", "era", "es", "esa", "ese", "eso", "esta",
    "está", "estan", "están", "este", "esto", "fue", "ha", "hace", "hay", "la",
    "las", "le", "les", "lo", "los", "mas", "más", "me", "mi", "mis", "no",
    "nos", "o", "para", "pero", "por", "porque", "que", "qué", "se", "si",
    "sí", "sin", "sobre", "solo", "su", "sus", "tambien", "también", "te",
    "tengo", "un", "una", "uno", "varios", "y", "ya",
)

# Classifier words: two or more Unicode letters, digits or underscores.
TERM_PATTERN = "[\\p{L}\\p{N}_]{2,}"


def col_or_empty(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Python's str.strip())."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only values."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (strip(c) == F.lit(""))


def collapse_ws(c: Column) -> Column:
    return F.regexp_replace(c, f"{WS_CLASS}+", " ")


def normalize(c: Column | str) -> Column:
    """Lowercase, strip and collapse whitespace runs to one space; null becomes ''."""
    return collapse_ws(strip(F.lower(col_or_empty(c))))


def compose(title: Column | str = "title", description: Column | str = "description") -> Column:
    """Title + one space + description, a null field taken as empty (no stripping)."""
    return F.concat(col_or_empty(title), F.lit(" "), col_or_empty(description))


def scoring_text(title: Column | str = "title", description: Column | str = "description") -> Column:
    """The composed text with surrounding whitespace removed, as scoring reads it."""
    return strip(compose(title, description))


def normalized_text(title: Column | str = "title", description: Column | str = "description") -> Column:
    return normalize(compose(title, description))


def dedup_key(c: Column | str) -> Column:
    """Per-field uniqueness key: normalize, then delete everything outside DEDUP_KEEP."""
    return F.regexp_replace(normalize(c), f"[^{DEDUP_KEEP}]", "")


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-whitespace characters; null or blank gives 0."""
    return F.regexp_count(col_or_empty(c), F.lit(f"{NOT_WS_CLASS}+")).cast("long")


def content_tokens(text: Column) -> Column:
    """Runs of Spanish letters of the normalized text, without short words and stopwords."""
    runs = F.regexp_extract_all(normalize(text), F.lit(f"([{CONTENT_LETTERS}]+)"), 1)
    stop = F.array(*[F.lit(w) for w in SPANISH_STOPWORDS])
    return F.filter(runs, lambda t: (F.length(t) >= CONTENT_MIN_LEN) & ~F.array_contains(stop, t))


# Hangul syllables decompose by arithmetic: a leading consonant, a vowel and perhaps a tail.
HANGUL_FIRST, HANGUL_LAST = 0xAC00, 0xD7A3
HANGUL_LEADS = "".join(map(chr, range(0x1100, 0x1113)))
HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
HANGUL_TAILS = "".join(map(chr, range(0x11A8, 0x11C3)))


def fold_text(s: str) -> str:
    """:func:`fold` for a plain string, such as a search term."""
    return "".join(ch for ch in unicodedata.normalize("NFKD", s.lower()) if not unicodedata.combining(ch))


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Accent folding of single characters, from unicodedata: NFKD, then drop combining marks.

    Returns the ``translate`` source and target strings for one-to-one (or deleting)
    mappings, and the characters that become several.  Characters that stay as they are and
    Hangul syllables are left out.
    """
    src, dst, deleted, multi = [], [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF or HANGUL_FIRST <= cp <= HANGUL_LAST:
            continue
        folded = "".join(x for x in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(x))
        if not folded:
            deleted.append(ch)
        elif len(folded) > 1:
            multi.append((ch, folded))
        elif folded != ch:
            src.append(ch)
            dst.append(folded)
    # translate() deletes source characters that have no counterpart in the target.
    return "".join(src) + "".join(deleted), "".join(dst), tuple(multi)


def _expand_character(ch: Column) -> Column:
    """The characters that one character decomposes to, if they are several; else itself."""
    _, _, multi = _fold_tables()
    place = F.position(ch, F.lit("".join(source for source, _ in multi)))
    several = F.element_at(F.split(F.lit("\n".join(target for _, target in multi)), "\n"), place)
    syllable = F.ascii(ch) - HANGUL_FIRST
    tail = syllable % 28

    def letter(letters: str, at: Column) -> Column:
        return F.substr(F.lit(letters), at.cast("int"), F.lit(1))

    hangul = F.concat(letter(HANGUL_LEADS, F.floor(syllable / 588) + 1), letter(HANGUL_VOWELS, F.floor(syllable % 588 / 28) + 1),
                      F.when(tail > 0, letter(HANGUL_TAILS, tail)).otherwise(""))
    return (F.when(syllable.between(0, HANGUL_LAST - HANGUL_FIRST), hangul)
            .when(place > 0, several).otherwise(ch))


def fold_accents(c: Column) -> Column:
    """NFKD decomposition with combining marks removed ('ñ' -> 'n', 'ß' stays)."""
    src, dst, multi = _fold_tables()
    # Only the rare texts with characters that become several are taken apart. translate() finds
    # them: it deletes those characters, so the text gets shorter.
    rare = F.length(F.translate(c, "".join(ch for ch, _ in multi), "")) < F.length(c)
    rare = rare | c.rlike(f"[{chr(HANGUL_FIRST)}-{chr(HANGUL_LAST)}]")
    characters = F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0))
    expanded = F.array_join(F.transform(characters, _expand_character), "")
    return F.translate(F.when(rare, expanded).otherwise(c), src, dst)


def fold(c: Column | str) -> Column:
    """Lowercase then fold accents: the case- and accent-insensitive comparison form."""
    c = F.col(c) if isinstance(c, str) else c
    return fold_accents(F.lower(c))


def classifier_words(text: Column) -> Column:
    """Lowercased, accent-free words of two or more letters, digits or underscores."""
    return F.regexp_extract_all(fold(col_or_empty(text)), F.lit(TERM_PATTERN), 0)


def unigrams_and_bigrams(words: Column) -> Column:
    """All words in order, then all adjacent pairs joined by one space, in order."""
    n = F.size(words)
    pairs = F.when(
        n > 1,
        F.zip_with(F.slice(words, 1, n - 1), F.slice(words, 2, n - 1),
                   lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(words, pairs)


def ngram_terms(text: Column) -> Column:
    """Terms as one expression; prefer :func:`with_terms`, which folds each text once."""
    return unigrams_and_bigrams(classifier_words(text))


def with_terms(df: DataFrame, text: Column, name: str = "terms") -> DataFrame:
    """Add the classifier terms of ``text`` as column ``name``.

    The words are projected first, so the folding and tokenizing run once per row even
    though the pair-building expression reads the words several times.
    """
    return (df.withColumn("_words", classifier_words(text))
            .withColumn(name, unigrams_and_bigrams(F.col("_words"))).drop("_words"))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy text work at least one partition per core.

    Large inputs already have many partitions and pass through unchanged; a small table
    stored as a single row group is spread out so its rows are not handled by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
