"""Part-of-speech label maps, applied as literal map lookups in the plan."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dictionary POS labels the lexicon accepts, and what each maps to; exact and
# case-sensitive on the whole raw label. Anything else maps to ''.
DICTIONARY_POS = {
    "adjektif": "kata sifat",
    "kata nama": "kata nama",
    "kata sendi": "kata sendi",
    "kata kerja": "kata kerja",
    "kata sifat": "kata sifat",
    "kata keterangan": "kata keterangan",
    "kata ganti nama": "kata ganti nama",
    "kata penentu": "kata penentu",
    "kata bilangan": "kata bilangan",
    "partikel": "partikel",
    "simbol": "simbol",
    "nama khas": "nama khas",
}

# Universal POS tag to the Malay display label; other tags are 'Unknown'.
DISPLAY_LABELS = {
    "NOUN": "Kata Nama",
    "PROPN": "Nama Khas",
    "VERB": "Kata Kerja",
    "ADJ": "Kata Sifat",
    "ADV": "Kata Keterangan",
    "ADP": "Kata Sendi",
    "PRON": "Kata Ganti Nama",
    "DET": "Kata Penentu",
    "NUM": "Kata Bilangan",
    "PART": "Partikel",
    "SYM": "Simbol",
    "X": "Lain-lain",
}

# Universal POS tag to the gold-standard label; other tags have none (NULL).
GOLD_LABELS = {
    "NOUN": "kata nama",
    "PROPN": "kata nama",
    "VERB": "kata kerja",
    "ADJ": "kata adjektif",
    "ADV": "kata adverba",
    "ADP": "kata sendi nama",
    "PRON": "kata ganti nama",
    "DET": "kata tugas",
    "NUM": "kata tugas",
    "PART": "kata tugas",
    "SYM": "kata tugas",
    "X": "kata tugas",
    "CCONJ": "kata hubung",
    "SCONJ": "kata hubung",
    "INTJ": "kata seru",
    "AUX": "kata bantu",
}


def literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(c: Column, mapping: dict[str, str], default: str | None) -> Column:
    """``mapping[c]``, ``default`` for other values, NULL for NULL."""
    found = F.try_element_at(literal_map(mapping), c)
    if default is not None:
        found = F.coalesce(found, F.lit(default))
    return F.when(c.isNotNull(), found)


def normalize_dictionary_pos(raw: Column, mapping: dict[str, str] = DICTIONARY_POS) -> Column:
    return lookup(raw, mapping, "")


def display_label(tag: Column, mapping: dict[str, str] = DISPLAY_LABELS) -> Column:
    return lookup(tag, mapping, "Unknown")


def gold_label(tag: Column, mapping: dict[str, str] = GOLD_LABELS) -> Column:
    return lookup(tag, mapping, None)
