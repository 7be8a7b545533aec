"""Fill-in-the-middle examples: a text cut twice and put together in another order.

Texts are cut between units: runs of ASCII letters, and single other
characters. An indexable skip list finds the cuts. The text itself is its
ground lane; each express lane above has one link for ``FANOUT`` links below,
and a link carries how many units, characters and bytes it passes. The way to
a unit goes down the lanes, adding up what the links pass, and ends with a
short walk over the text. The list of a text takes a few numbers per
``GROUND_UNITS`` units, not one per unit.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.session import ship_package

UNIT = re.compile(rb"[A-Za-z]+|[\x00-@\[-`{-\x7F]|[\xC2-\xF4][\x80-\xBF]+")
FANOUT = 16
GROUND_UNITS = 64
# Bytes looked at in one step while a list is built.
STEP_BYTES = 1 << 20
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class SkipList:
    """Express lanes over the units of a UTF-8 text. A link is (units, characters, bytes)."""

    def __init__(self, text: bytes):
        self.text = text
        links, units, letter = [], 0, False
        # First byte and character number of every ``GROUND_UNITS``-th unit.
        marks_byte, marks_char, chars = [], [], 0
        for at in range(0, len(text), STEP_BYTES):
            part = np.frombuffer(text, dtype=np.uint8, count=min(STEP_BYTES, len(text) - at), offset=at)
            letters = ((part | 32) - np.uint8(97)) < 26
            first_of_char = (part & 0xC0) != 0x80
            before = np.empty_like(letters)
            before[0], before[1:] = letter, letters[:-1]
            starts = np.flatnonzero(first_of_char & ~(letters & before))
            marked = starts[-units % GROUND_UNITS :: GROUND_UNITS]
            characters = np.cumsum(first_of_char)
            marks_byte.append(marked + at)
            marks_char.append(characters[marked] - 1 + chars)
            units, chars, letter = units + len(starts), chars + int(characters[-1]), bool(letters[-1])
        self.units, self.chars = units, chars
        if units:
            size = np.full(-(-units // GROUND_UNITS), GROUND_UNITS)
            size[-1] = units - GROUND_UNITS * (len(size) - 1)
            ends = ((np.concatenate(marks_char), chars), (np.concatenate(marks_byte), len(text)))
            links = np.column_stack([size, *(np.diff(np.append(at, end)) for at, end in ends)])
        self.lanes = [links]
        while len(self.lanes[-1]) > FANOUT:
            below = self.lanes[-1]
            self.lanes.append(np.add.reduceat(below, np.arange(0, len(below), FANOUT), axis=0))

    def find(self, rank: int) -> tuple[int, int]:
        """Characters and bytes before the unit with this rank; the number of units finds the end of the text."""
        passed = [0, 0, 0]
        link = 0
        for lane in reversed(self.lanes):
            link *= FANOUT
            for step in lane[link : link + FANOUT].tolist() if len(lane) else ():
                if passed[0] + step[0] > rank:
                    break
                passed = [a + b for a, b in zip(passed, step)]
                link += 1
        left, (_, chars, at) = rank - passed[0], passed
        while left:
            end = UNIT.match(self.text, at).end()
            # A unit is one character unless it is a run of letters, which are one byte each.
            chars += end - at if self.text[at] < 0x80 else 1
            at, left = end, left - 1
        return chars, at


def cut_places(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Units of each text, and the characters before the first cut and between both.

    The cuts fall after as many units as ``one`` and ``other`` leave when
    divided by the number of units plus one.
    """
    rows = np.zeros((len(text), 3), dtype=np.int64)
    for i, (value, a, b) in enumerate(zip(text, one, other)):
        lanes = SkipList(value)
        low, high = sorted((a % (lanes.units + 1), b % (lanes.units + 1)))
        start, end = lanes.find(low)[0], lanes.find(high)[0]
        rows[i] = lanes.units, start, end - start
    return pd.DataFrame(rows, columns=["units", "prefix_chars", "middle_chars"])


def draws(key: Column, seed: int) -> Column:
    """Four repeatable random integers below 2**32 for each key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substr(digest, 8 * i + 1, F.lit(8)), 16, 10).cast("long"))


def transform(
    documents: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1, rate: int = 90, suffix_first: int = 20
) -> DataFrame:
    """Add ``fim``: a struct of n (units), form, prefix_chars, middle_chars and output. All rows and columns stay.

    ``rate`` percent of the texts are cut at two random places; of these,
    ``suffix_first`` percent take the form ``spm`` (suffix, prefix, middle)
    and the others ``psm``. The rest stay ``plain``, as do empty and NULL
    texts and those that contain one of the marks, so a text can always be
    restored. What is drawn depends on ``seed`` and the key alone: repeated
    keys draw alike, and a NULL key counts as empty. An existing column
    ``fim`` is replaced.
    """
    ship_package(documents.sparkSession)
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    h = draws(F.col(key), seed)
    cut = F.pandas_udf(cut_places, "units long, prefix_chars long, middle_chars long")
    places = cut(value.cast("binary"), F.get(h, F.lit(0)), F.get(h, F.lit(1)))
    columns = [F.col(f"`{c}`") for c in documents.columns if c != "fim"]
    cut = documents.select(*columns, F.struct(places.alias("at"), h.alias("h"), value.alias("text")).alias("fim"))
    start, size, whole = F.col("fim.at.prefix_chars").cast("int"), F.col("fim.at.middle_chars").cast("int"), F.col("fim.text")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(whole, F.lit(mark))
    form = F.when((whole == "") | marked | (F.get("fim.h", F.lit(2)) % 100 >= rate), "plain").when(
        F.get("fim.h", F.lit(3)) % 100 < suffix_first, "spm"
    ).otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substr(whole, F.lit(1), start))
    middle = F.concat(F.lit(MIDDLE), F.substr(whole, start + 1, size))
    suffix = F.concat(F.lit(SUFFIX), F.substr(whole, start + size + 1))
    formed = cut.withColumn("fim", F.struct("fim.*", form.alias("form")))
    known = F.col("fim.form")
    output = F.when(known == "plain", whole).when(known == "spm", F.concat(suffix, prefix, middle)).otherwise(
        F.concat(prefix, suffix, middle)
    )
    return formed.withColumn("fim", F.struct(
        F.col("fim.at.units").alias("n"), known.alias("form"),
        F.when(known != "plain", F.col("fim.at.prefix_chars")).alias("prefix_chars"),
        F.when(known != "plain", F.col("fim.at.middle_chars")).alias("middle_chars"), output.alias("output"),
    ))


def restore(output: Column, form: Column) -> Column:
    """The text that ``transform`` cut, from its output and form alone."""

    def between(mark: str, following: str) -> Column:
        return F.substring_index(F.substring_index(output, mark, -1), following, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "plain", output).when(form == "spm", spm).otherwise(psm)
