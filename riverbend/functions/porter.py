"""Porter's suffix-stripping stemmer for lower-case English words.

Written from the rules of the 1980 paper ("An algorithm for suffix stripping"),
with the author's two later revisions: ``bli`` becomes ``ble`` (not only
``abli``), and ``logi`` becomes ``log``.  Every step is a table of suffixes; the
longest suffix that a word ends with is the only one considered, and it is
replaced if what stands before it meets the step's condition.

Words of one or two characters stay as they are.  Every character but a, e, i,
o, u, and y after a consonant, counts as a consonant, digits included.

Jobs call this once per distinct word, never once per occurrence.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize", "bli": "ble", "alli": "al",
    "entli": "ent", "eli": "e", "ousli": "ous", "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al",
    "iveness": "ive", "fulness": "ful", "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble",
    "logi": "log",
}
ENDINGS = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
REMOVED = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(), "")


def shape(word: str) -> str:
    """The word as a string of ``c`` for consonants and ``v`` for vowels."""
    kinds = ""
    for letter in word:
        vowel = letter in "aeiou" or letter == "y" and kinds.endswith("c")
        kinds += "v" if vowel else "c"
    return kinds


def measure(stem: str) -> int:
    """How often a run of vowels is followed by a run of consonants."""
    return shape(stem).count("vc")


def ends_short(stem: str) -> bool:
    """Consonant, vowel, consonant at the end, the last one not w, x or y."""
    return shape(stem).endswith("cvc") and stem[-1] not in "wxy"


def ends_double(stem: str) -> bool:
    return stem[-2:-1] == stem[-1:] and shape(stem).endswith("c")


def replace_suffix(word: str, rules: Mapping[str, str], long_enough: int = 0) -> str:
    """Apply the rule of the longest suffix of ``word`` in ``rules``, if any and if
    the stem before it measures at least ``long_enough``; -ion also needs an s or t."""
    for size in range(min(7, len(word)), 0, -1):
        suffix = word[-size:]
        if suffix in rules:
            stem = word[:-size]
            fits = measure(stem) >= long_enough and (suffix != "ion" or stem.endswith(("s", "t")))
            return stem + rules[suffix] if fits else word
    return word


def strip_participle(word: str) -> str:
    """Remove -ed and -ing, and give the stem back the ending it lost."""
    if word.endswith("eed"):
        return word[:-1] if measure(word[:-3]) > 0 else word
    stem = word[:-2] if word.endswith("ed") else word[:-3] if word.endswith("ing") else ""
    if "v" not in shape(stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if ends_double(stem):
        return stem if stem[-1] in "lsz" else stem[:-1]
    return stem + "e" if measure(stem) == 1 and ends_short(stem) else stem


def tidy_end(word: str) -> str:
    """Drop a final e and one l of a final double l where the stem is long enough."""
    if word.endswith("e"):
        size = measure(word[:-1])
        if size > 1 or size == 1 and not ends_short(word[:-1]):
            word = word[:-1]
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


@lru_cache(maxsize=65536)
def stem(word: str) -> str:
    """The Porter stem of a lower-case word."""
    if word is None or len(word) <= 2:
        return word
    word = strip_participle(replace_suffix(word, PLURALS))
    if word.endswith("y") and "v" in shape(word[:-1]):
        word = word[:-1] + "i"
    word = replace_suffix(word, DOUBLE_SUFFIXES, long_enough=1)
    word = replace_suffix(word, ENDINGS, long_enough=1)
    word = replace_suffix(word, REMOVED, long_enough=2)
    return tidy_end(word)
