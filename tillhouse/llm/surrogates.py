"""Pseudonymize personal data with synthetic values of the same type, using only DataFrame operations.

Mentions that match after normalising case and punctuation belong to the same entity. Each entity
gets one surrogate for the whole corpus, rendered in the original format of each mention. Texts stay
readable, and references to the same person or account stay consistent.
"""

from __future__ import annotations

import hmac
import warnings
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import personal_data
from tillhouse.llm.expressions import let, array_sum
from tillhouse.llm.personal_data import (
    GENDERED_ENDING,
    GIVEN_NAME,
    GIVEN_NAMES,
    SECRET,
    SURNAME,
)
from tillhouse.sources.scratch import Materializer, materialize, short_lived

SECRET_CONFIG_KEY = "spark.tillhouse.surrogates.secret"

_ENTITY_KEY = ["kind", "value"]
_MAX_IN_FORMAT_ATTEMPTS = 6
# Octets exceed 255 only after this many extra attempts, i.e. if the corpus holds most IPv4 addresses.
_MAX_ADDRESS_ATTEMPTS = 32
# Treat an escaped newline (backslash + "n") as one punctuation character so that JSON stays valid.
_ESCAPED_BREAK = r"\\[nN]"
_HEX_KINDS = "ipv6", "mac_address", SECRET
# Each character's replacement is drawn from the pool of the first character class it matches.
_CHARACTER_POOLS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجحدرزسعفقكلمنه"),
    (r"\p{IsArmenian}", "աբգդեզթիլկհմնոպստր"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमयरलवसह"),
    (r"\p{IsGeorgian}", "აბგდევზთიკლმნოპრს"),
    (r"\p{IsHan}", "山川田中木林本水天文明安平高大小"),
    (r"\p{IsHangul}", "가나다라마바사아자하민서지현우영"),
    (r"\p{IsHebrew}", "אבגדהוזחטילמנסרשת"),
    (r"\p{IsHiragana}", "あいうかきこさしたなのはまみやり"),
    (r"\p{IsKatakana}", "アイウカキコサシタナノハマミヤリ"),
    (r"\p{IsThai}", "กขคงจชดตทนบปมยรลวส"),
    (".", "bcdfghjklmnprstvwz"),
)


def get_session_secret(spark: SparkSession) -> str:
    """Return the secret from the session config. If unset, warn and return an insecure default."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    warnings.warn(
        f"Set {SECRET_CONFIG_KEY}, or surrogates can be traced back", stacklevel=2
    )
    return "for trials only"


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace the entities in ``text`` and add ``replaced``, the kind of each mention in order.

    Surrogates are derived deterministically from ``secret``. A given name maps to another of the
    same gender and script. Other values keep their length, script, case, punctuation and meaningful
    parts, such as a country code or a surname's gendered ending. Addresses and IBANs stay valid,
    and card numbers get a Luhn check digit.

    Different entities never share a surrogate and, except for given names, no surrogate collides
    with a real value in the corpus. If a format runs out of unused values, the surrogate is
    lengthened.

    Rows with null or empty text, or with no entities, pass through unchanged and are never
    shuffled. No other column is inspected, so null IDs and duplicate rows are supported, and empty
    input produces empty output. An existing ``replaced`` column is dropped.
    """
    docs, text = docs.drop("replaced"), F.col("text")
    has_pii = personal_data.has_mentions(text)
    pii_docs = materialize(
        docs.filter(has_pii).select(
            F.monotonically_increasing_id().alias("number"),
            F.struct("*").alias("row"),
            personal_data.extract_person_names(text).alias("names"),
        )
    )
    with short_lived(docs.sparkSession) as materialize_temp:
        mentions = materialize_temp(_extract_mentions(pii_docs))
        surrogates = _assign_surrogates(
            materialize_temp(mentions.select(*_ENTITY_KEY).distinct()),
            secret,
            materialize_temp,
        )
        formatted = F.concat(
            "head", _apply_original_format(F.col("surrogate"), F.col("body")), "tail"
        )
        replacements = materialize(
            mentions.join(surrogates, _ENTITY_KEY)
            .select(
                "number",
                F.struct("place", "kind", formatted.alias("text")).alias("replacement"),
            )
            .groupBy("number")
            .agg(F.sort_array(F.collect_list("replacement")).alias("replacements"))
        )

    segments = F.split("row.text", personal_data.mention_pattern(F.col("names")))
    pieces = F.zip_with(
        segments,
        "replacements.text",
        lambda segment, new: F.concat_ws("", segment, new),
    )
    rewritten = (
        pii_docs.join(replacements, "number")
        .withColumn("row", F.col("row").withField("text", F.array_join(pieces, "")))
        .select("row.*", "replacements.kind")
    )
    unchanged = docs.filter(~has_pii).withColumn(
        "replaced", F.array().cast("array<string>")
    )
    return unchanged.union(rewritten)


def _extract_mentions(pii_docs: DataFrame) -> DataFrame:
    matches = F.regexp_extract_all(
        "row.text", personal_data.mention_pattern(F.col("names")), 0
    )
    normalized = F.regexp_replace(F.lower("body"), rf"{_ESCAPED_BREAK}|[^\pL\pN]", "")
    return (
        pii_docs.select("number", F.posexplode(matches).alias("place", "mention"))
        .withColumn("kind", personal_data.classify_mention(F.col("mention")))
        .withColumn(
            "parts", personal_data.split_mention(F.col("mention"), F.col("kind"))
        )
        .select("number", "place", "kind", "parts.*")
        .withColumn("value", _column_if_ipv4(normalized, "body"))
    )


def _assign_surrogates(
    entities: DataFrame, secret: str, materialize_temp: Materializer
) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``(kind, value)``.

    Each iteration generates a candidate for every pending entity. A candidate is rejected if it
    collides with a real value or an already assigned surrogate. If several entities get the same
    candidate, it goes to the one with the smallest value.
    """
    is_given_name = F.col("kind") == GIVEN_NAME
    mapped_name = _build_given_name_map(secret)[F.col("value")]
    assignments = [entities.filter(is_given_name).withColumn("surrogate", mapped_name)]
    pending = entities.filter(~is_given_name)
    reserved = pending.select("kind", F.col("value").alias("surrogate"))
    n_pending = pending.count()
    for attempt in count():
        if not n_pending:
            return reduce(DataFrame.unionByName, assignments)
        seed = F.concat_ws(
            "\n", F.lit(_derive_key(secret, f"attempt {attempt}")), *_ENTITY_KEY
        )
        candidates = pending.withColumn("seed", F.sha2(seed, 256)).select(
            *_ENTITY_KEY,
            _generate_candidate(max(0, attempt + 1 - _MAX_IN_FORMAT_ATTEMPTS)).alias(
                "surrogate"
            ),
        )
        has_gendered_ending = (F.col("kind") == SURNAME) & F.col("surrogate").rlike(
            f"{GENDERED_ENDING}$"
        )
        accepted = materialize_temp(
            candidates.unionByName(reserved, allowMissingColumns=True)
            .groupBy("kind", "surrogate")
            .agg(
                F.min("value").alias("value"),
                F.every(F.col("value").isNotNull()).alias("free"),
            )
            .filter(F.col("free") & ~has_gendered_ending)
            .drop("free")
        )
        assignments.append(accepted)
        reserved = reserved.unionByName(accepted.drop("value"))
        if n_pending := n_pending - accepted.count():
            pending = materialize_temp(pending.join(accepted, _ENTITY_KEY, "left_anti"))


def _derive_key(secret: str, purpose: str) -> str:
    """Derive a purpose-specific HMAC key so that the secret never appears in a query plan."""
    return hmac.new(secret.encode(), purpose.encode(), "sha256").hexdigest()


def _build_given_name_map(secret: str) -> Column:
    """Map each given name to the next one of the same gender and script, in keyed-hash order."""
    pairs = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.lower().split(), key=lambda name: _derive_key(secret, name)
        )
        pairs += zip(shuffled, shuffled[1:] + shuffled[:1])
    return F.str_to_map(
        F.lit(",".join(f"{name}:{surrogate}" for name, surrogate in pairs))
    )


def _generate_candidate(extra_chars: int) -> Column:
    """Generate a candidate from ``seed`` in the format of ``value``, lengthened by ``extra_chars``."""
    kind, value = F.col("kind"), F.col("value")

    def random_int(index: Column, upper_bound: Column) -> Column:
        return F.pmod(F.xxhash64("seed", index), upper_bound)

    def replace_char(char: Column, index: Column) -> Column:
        is_hex_letter = (
            kind.isin(*_HEX_KINDS) & char.rlike("[a-f]") & value.rlike("^[0-9a-f]+$")
        )
        pools = (
            F.when(char.rlike(pattern), pool) for pattern, pool in _CHARACTER_POOLS
        )
        pool = F.coalesce(F.when(is_hex_letter, "abcdef"), *pools)
        return let(
            pool,
            lambda pool: F.substr(
                pool, random_int(index, F.length(pool)) + 1, F.lit(1)
            ),
        )

    def replace_octet(octet: Column, index: Column) -> Column:
        if extra_chars:
            return random_int(
                index, F.lit(256 << extra_chars // _MAX_ADDRESS_ATTEMPTS)
            ).cast("string")
        bounds = F.lit([1, 10, 100, 256])
        n_digits = F.length(octet)
        lower_bound = bounds[n_digits - 1]
        return (lower_bound + random_int(index, bounds[n_digits] - lower_bound)).cast(
            "string"
        )

    # Append "x" so that a value with no letters or digits still has a character class to pad with.
    padded = F.rpad(value, F.length(value) + extra_chars, F.concat(value, F.lit("x")))
    candidate = F.array_join(F.transform(_split_characters(padded), replace_char), "")
    return (
        F.when(
            kind == "ipv4",
            F.array_join(F.transform(F.split(value, r"\."), replace_octet), "."),
        )
        .when(kind == "card", let(candidate, _with_luhn_check_digit))
        .when(kind == "iban", let(candidate, _with_iban_check_digits))
        .otherwise(candidate)
    )


def _with_luhn_check_digit(candidate: Column) -> Column:
    """Return a Luhn-valid card number with the same leading network digit as ``value``."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (2 - index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = F.concat(F.left("value", F.lit(1)), F.substr(candidate, F.lit(3)))
    total = array_sum(F.transform(_split_characters(F.reverse(digits)), weight_digit))
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(candidate: Column) -> Column:
    """Set the candidate's two check digits so that its mod-97 checksum matches that of ``value``.

    The country code contributes equally to both checksums, so it is not needed.
    """

    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    old_bban, new_bban = (
        F.substr(account, F.lit(3)) for account in (F.col("value"), candidate)
    )
    old_mod, new_mod = (
        F.aggregate(_split_characters(bban), F.lit(0), update_mod97)
        for bban in (old_bban, new_bban)
    )
    # The country code and check digits form the last six digits of the mod-97 dividend.
    check_digits = F.left("value", F.lit(2)).cast("int") + (old_mod - new_mod) * 10**6
    return F.format_string("%02d%s", F.pmod(check_digits - 2, F.lit(97)) + 2, new_bban)


def _apply_original_format(surrogate: Column, body: Column) -> Column:
    """Replace the letters and digits of ``body`` with the surrogate's characters, preserving case."""

    def make_state(output: Column, remaining: Column) -> Column:
        return F.struct(output.alias("written"), remaining.alias("rest"))

    def match_case(text: Column, reference: Column) -> Column:
        return F.when(reference == F.upper(reference), F.upper(text)).otherwise(text)

    def merge(acc: Column, char: Column) -> Column:
        output, remaining = acc["written"], acc["rest"]
        new_char = match_case(F.left(remaining, F.lit(1)), char)
        replaced = make_state(F.concat(output, new_char), F.substr(remaining, F.lit(2)))
        return F.when(char.rlike(r"^[\pL\pN]"), replaced).otherwise(
            make_state(F.concat(output, char), remaining)
        )

    def finish(acc: Column) -> Column:
        return F.concat(acc["written"], match_case(acc["rest"], body))

    formatted = F.aggregate(
        _split_characters(body), make_state(F.lit(""), surrogate), merge, finish
    )
    return _column_if_ipv4(formatted, "surrogate")


def _column_if_ipv4(default: Column, col_name: str) -> Column:
    """Return ``col_name`` as is for IPv4 addresses, whose dots are significant, else ``default``."""
    return F.when(F.col("kind") == "ipv4", F.col(col_name)).otherwise(default)


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s){_ESCAPED_BREAK}|."), 0)
