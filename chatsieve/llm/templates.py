"""Convert texts to templates by replacing numbers, names, units and pronouns with typed placeholders."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
    zip_with,
)


class Slot(IntEnum):
    """Placeholder types. Every other word in a template is represented by its 64-bit hash."""

    NUMBER = 1
    NAME = 2
    UNIT = 3
    PRONOUN = 4


# English words that map to a placeholder. Pronouns are included because they change when a name is substituted.
SLOT_WORDS = {
    Slot.NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
        eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    """.split(),
    Slot.UNIT: """
        % percent ° degree degrees $ € £ ¥ cent cents dollar dollars euro euros pound pounds yen
        mm cm km meter meters metre metres centimeter centimeters centimetre centimetres kilometer kilometers kilometre
        kilometres inch inches foot feet yard yards mile miles mph
        mg kg lb lbs oz gram grams kilogram kilograms ounce ounces ton tons
        ml liter liters litre litres cup cups pint pints gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years
    """.split(),
    Slot.PRONOUN: "he him his she her hers they them their theirs".split(),
}

# English words that are capitalised at the start of a sentence and must not be treated as names.
SENTENCE_START_WORDS = """
    after an and at before but calculate each every find for from given how if in it on suppose the then there this
    to what when where which while who why with
""".split()

_CAPITALISED = r"\p{Lu}\p{Ll}++(?![\p{L}\p{M}])"
_NAME_PART = rf"(?!(?:{'|'.join(word.capitalize() for word in SENTENCE_START_WORDS)})\b){_CAPITALISED}"
# Kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\u3040-\u30FF\u4E00-\u9FFF"
_WORD = "|".join(
    [
        rf"(?={_CAPITALISED}\s++\p{{Lu}}){_NAME_PART}(?:\s++{_NAME_PART}){{1,2}}",
        rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]++",
        r"\d++(?:[.,]\d++){0,6}",
        rf"[%°$€£¥\p{{N}}{_UNSPACED_SCRIPT_RANGES}]",
    ]
)


def is_slot(shape: Column) -> Column:
    return shape.between(min(Slot).value, max(Slot).value)


def _word_shape(written: Column, word: Column) -> Column:
    known_word_shape = xxhash64(word)
    for slot, words in SLOT_WORDS.items():
        known_word_shape = when(word.isin(words), slot.value).otherwise(
            known_word_shape
        )
    # Check the combined list first so that most words skip the per-slot lookups.
    known_words = [
        *SENTENCE_START_WORDS,
        *(word for words in SLOT_WORDS.values() for word in words),
    ]
    return (
        when(word.isin(known_words), known_word_shape)
        .when((word < ":") & (word >= "0"), Slot.NUMBER.value)
        .when((written != word) & written.rlike(r"^\p{Lu}\p{Ll}"), Slot.NAME.value)
        .otherwise(xxhash64(word))
    )


def as_templates(df: DataFrame, key: Column | str) -> DataFrame:
    """Return the key, the lowercased `words` of `text`, and their `shapes` (a `Slot` or a hash per word).

    Punctuation is dropped. Up to three consecutive capitalised words form one name. Null text yields no words.
    """
    words_df = df.select(
        key,
        regexp_extract_all(coalesce("text", lit("")), lit(_WORD), 0).alias("written"),
    )
    lowercased_df = words_df.withColumn(
        "words", transform("written", lambda word: lower(word))
    )
    return lowercased_df.withColumn(
        "shapes", zip_with("written", "words", _word_shape)
    ).drop("written")
