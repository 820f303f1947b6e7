"""Regex-based column expressions for detecting personal data (PII) and secrets."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

GIVEN_NAME = "given_name"
SURNAME = "surname"
SECRET = "secret"

# Common given names, keyed by script and typically associated gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Carmen Claire Elena Elizabeth Emily Emma Isabel Jane
        Jennifer Julia Laura Linda Lucía Maria Marie Mary Monika Olivia Patricia Sabine Sarah Sofia
        Sophie Susan Ursula""",
    (
        "latin",
        "male",
    ): """Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier
        John José Joseph Juan Klaus Louis Michael Paul Peter Pierre Richard Robert Stefan Thomas
        William Wolfgang""",
    ("latin", "either"): "Alex Camille Casey Dominique Jamie Kim Robin Sam Sascha",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτρης Ιωάννης Κώστας Νίκος Παναγιώτης",
}
TITLES = "Mr Mrs Ms Mx Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split()
# Surname suffixes that indicate gender.
GENDERED_ENDING = "(?iu:[oe]va?|sk[aiy]|[ое]ва?|ина?|ск(?:ий|ая)|ο[ςυ]|ης)"

# Access token prefixes of well-known services.
_TOKEN_PREFIX = "(?:AIza|AKIA|gh[pousr]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-)"
_SECRET_LABEL = (
    r"""(?i:token|secret|passw(?:or)?d|[_-]key|apikey)["']? {0,3}[=:] {0,3}["']?"""
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"


class EntityKind(NamedTuple):
    """An entity type. ``head`` and ``tail`` match the type-indicating prefix and suffix to keep."""

    name: str
    pattern: str | None
    head: str = ""
    tail: str = ""


ENTITY_KINDS = (
    EntityKind(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        tail=r"\.\p{L}+",
    ),
    EntityKind("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityKind("ipv6", f"(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}}"),
    EntityKind(
        "mac_address", r"(?<![:-])\p{XDigit}{2}(?::\p{XDigit}{2}){5}(?!:\p{XDigit})"
    ),
    EntityKind("card", r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2}(?: ?(?![A-Z]{4})[A-Z\d]{4}){0,4}(?: ?\d{1,3})?",
        head="[A-Z]{2}",
    ),
    EntityKind("social_security", r"\d{3}-\d\d-\d{4}"),
    EntityKind(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
        head=r"\+1|\+\d{2,3}(?=\D)|\+\d\d?",
    ),
    EntityKind(
        SECRET,
        rf"{_TOKEN_PREFIX}[\w-]{{16,255}}|eyJ[\w-]{{8,1024}}+(?:\.[\w-]{{8,8192}}+){{2}}",
        head=f"{_TOKEN_PREFIX}|eyJ",
    ),
    EntityKind(GIVEN_NAME, None),
    EntityKind(SURNAME, None, tail=f"(?<=..){GENDERED_ENDING}"),
)

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
# A value after a label such as "password:" is a secret if it is quoted or contains a digit.
_LABELLED_SECRET = (
    rf"""(?<=[=:"'] {{0,3}})(?<={_SECRET_LABEL})(?:(?<=["'])|(?=\S{{0,255}}\d))"""
    r"""[\p{L}\p{N}][^\s"']{4,4094}[\p{L}\p{N}]"""
)
_QUOTED_KEY = """(?<=["'])[0-9A-Fa-f]{32,128}(?=["'])"""
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[\p{L}\p{N}][^\s/@]{0,255}+(?=@)"
_BEARER_TOKEN = r"(?<=Bearer )(?=\S{0,255}\d)\p{Alnum}[\w.~+/-]{14,16382}\p{Alnum}"
# In a JSON string, the lines of a key are separated by escaped newlines.
_PRIVATE_KEY = (
    r"(?<=PRIVATE KEY-----)(?=(?:\s|\\n){1,32}[\p{Alnum}+/]{32})"
    r"[\p{Alnum}+/=\s\\]{32,16384}+(?=-----END)"
)
_CONTEXTUAL_PATTERNS = (
    _LABELLED_SECRET,
    _QUOTED_KEY,
    _URL_PASSWORD,
    _BEARER_TOKEN,
    _PRIVATE_KEY,
)
_FORMAT_PATTERNS = "|".join(
    [*_CONTEXTUAL_PATTERNS, *(kind.pattern for kind in ENTITY_KINDS if kind.pattern)]
)
_FORMATTED_ENTITY = f"{_START}(?:{_FORMAT_PATTERNS}){_END}"

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
_GIVEN_NAME = f"(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_NAME = r"(?:O['’])?\p{Lu}\p{Ll}{1,40}(?:-?\p{Lu}\p{Ll}{1,40}){0,2}"
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_START}"
    rf"(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}|(?={_GIVEN_NAME} ))"
    rf"({_NAME}(?:(?: {_GIVEN_NAME})?(?: \p{{Lu}}\.)? {_NAME})?){_END}"
)


def has_mentions(text: Column) -> Column:
    """Return whether the text contains any entity, or false if it is null.

    Much cheaper pre-checks skip each full regex search when it cannot match.
    """
    passes_prefilter = text.rlike(r"[\d@=:_-]")
    for prefix in "AIza", "AKIA", "eyJ":
        passes_prefilter |= text.contains(prefix)
    has_formatted_entity = passes_prefilter & text.rlike(_FORMATTED_ENTITY)
    return F.coalesce(has_formatted_entity | text.rlike(_PERSON), F.lit(False))


def extract_person_names(text: Column) -> Column:
    """Extract the words of names that follow a title or start with a known given name.

    Each word is also returned in upper case, as it might appear in a heading.
    """
    full_names = F.array_join(F.regexp_extract_all(text, F.lit(_PERSON), 1), " ")
    names = F.array_distinct(F.regexp_extract_all(full_names, F.lit(_NAME), 0))
    return F.flatten(F.transform(names, lambda name: F.array(name, F.upper(name))))


def mention_pattern(names: Column) -> Column:
    """Build a regex for every mention in a text, including standalone uses of its ``names``."""
    prefix = F.lit(f"{_START}(?:{_FORMAT_PATTERNS}|")
    suffix = F.lit(f"){_END}")
    with_names = F.concat(prefix, F.array_join(names, "|"), suffix)
    return F.when(F.size(names) > 0, with_names).otherwise(_FORMATTED_ENTITY)


def classify_mention(mention: Column) -> Column:
    """Return the entity kind of a string matched by ``mention_pattern``."""
    format_kinds = [
        F.when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name)
        for kind in ENTITY_KINDS
        if kind.pattern
    ]
    is_given_name = F.lower(mention).isin([name.lower() for name in _ALL_GIVEN_NAMES])
    name_kind = F.when(is_given_name, GIVEN_NAME).when(
        mention.rlike(r"^\p{Lu}[\p{L}'’-]+$"), SURNAME
    )
    return F.coalesce(*format_kinds, name_kind, F.lit(SECRET))


def split_mention(mention: Column, kind: Column) -> Column:
    """Split a mention into a struct of its ``head``, identifying ``body`` and ``tail``."""

    def extract_parts(entity_kind: EntityKind) -> Column:
        pattern = rf"(?s)^({entity_kind.head}|)(.*?)({entity_kind.tail}|)\z"
        groups = enumerate(("head", "body", "tail"), start=1)
        return F.struct(
            *(F.regexp_extract(mention, pattern, n).alias(name) for n, name in groups)
        )

    return F.coalesce(
        *(
            F.when(kind == entity_kind.name, extract_parts(entity_kind))
            for entity_kind in ENTITY_KINDS
        )
    )
