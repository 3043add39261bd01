"""Column expressions for a homomorphic hash of a text's multiset of paragraphs.

Each paragraph is hashed to a vector of `LANES` integers. A fingerprint is the hex-encoded sum of
those vectors modulo 2^32 (based on the lattice hash of Bellare and Micciancio, 1997). As a result:

- Texts with the same paragraph counts have the same fingerprint, regardless of paragraph order.
- `add` and `subtract_fingerprints` update a fingerprint incrementally, without the full text.
- The sum is also a random projection of the paragraph counts, which `dice_similarity` uses to
  estimate the overlap between two texts.

A paragraph is a non-empty line. Null and empty texts have the all-zero fingerprint. Accidental
collisions are negligible, but the hash is not designed to resist adversarial input. Only built-in
functions are used, and no shuffle is required.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arrays import bind
from tillbook.llm.frames import null_to_empty

LANES = 64
_LANE_BITS = 32
_LANE_DIGITS = _LANE_BITS // 4
# Each paragraph adds a signed integer of this width to each lane. The spare bits prevent overflow,
# which would distort the similarity estimate, for up to a million repeats of one paragraph.
_TERM_BITS = 12


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, keeping duplicates but no other columns."""
    return docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))


def fingerprint(text: Column, separator: str = r"\n") -> Column:
    """Compute the fingerprint of `text`, splitting paragraphs on the regex `separator`."""
    paragraphs = F.array_remove(F.split(null_to_empty(text), separator), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_paragraph(sums: Column, digest: Column) -> Column:
        return F.transform(
            sums,
            lambda acc, lane: acc
            + F.shiftright(F.xxhash64(lane, digest), 64 - _TERM_BITS),
        )

    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return _to_hex(F.aggregate(digests, zeros, add_paragraph))


def add(left: Column, right: Column) -> Column:
    """Add two fingerprints to get the fingerprint of their combined paragraphs."""
    return _to_hex(F.zip_with(_to_lanes(left), _to_lanes(right), lambda a, b: a + b))


def subtract_fingerprints(left: Column, right: Column) -> Column:
    """Subtract fingerprint `right` from `left` to get that of the remaining paragraphs."""
    return _to_hex(F.zip_with(_to_lanes(left), _to_lanes(right), lambda a, b: a - b))


def dice_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two fingerprints have in common, from 0 to 1.

    This is the Dice coefficient of the two vectors. It is exactly 1 if they are equal; otherwise
    the error is at most about 1 / sqrt(`LANES`). Returns null if either fingerprint is null.
    """

    def dice_terms(a: Column, b: Column) -> Column:
        a, b = a.cast("double"), b.cast("double")
        return F.struct((2 * a * b).alias("shared"), (a * a + b * b).alias("both"))

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    terms = F.zip_with(_to_lanes(left), _to_lanes(right), dice_terms)
    dice = bind(terms, lambda lanes: array_sum(lanes.shared) / array_sum(lanes.both))
    return F.when(left == right, 1.0).when(left != right, F.greatest(dice, F.lit(0.0)))


def _to_hex(lanes: Column) -> Column:
    def encode_lane(lane: Column) -> Column:
        return F.lpad(F.hex(F.pmod(lane, F.lit(1 << _LANE_BITS))), _LANE_DIGITS, "0")

    return F.lower(F.array_join(F.transform(lanes, encode_lane), ""))


def _to_lanes(hex_digits: Column) -> Column:
    def decode_lane(raw: Column, lane: Column) -> Column:
        digits = F.substring(raw, lane * _LANE_DIGITS + 1, _LANE_DIGITS).cast("string")
        unsigned = F.conv(digits, 16, 10).cast("long")
        return F.shiftright(F.shiftleft(unsigned, 64 - _LANE_BITS), 64 - _LANE_BITS)

    # Unlike a string, a binary value can be sliced without scanning from the start.
    lanes = F.sequence(F.lit(0), F.lit(LANES - 1))
    return bind(
        hex_digits.cast("binary"),
        lambda raw: F.transform(lanes, lambda n: decode_lane(raw, n)),
    )
