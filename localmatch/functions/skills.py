"""Skill extraction from free text and from certificate JSON, as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Skill keyword rules: each skill and the whole-word pattern of its trigger
# words, matched against lower-cased text (``\s*`` allows optional spaces).
SKILL_PATTERNS: list[tuple[str, str]] = [
    ("plumbing", r"plumbing|plumber|pipe|piping"),
    ("electrical", r"electrical|electrician|wiring|circuit"),
    ("carpentry", r"carpentry|carpenter|wood|furniture"),
    ("painting", r"painting|painter|paint"),
    ("hvac", r"hvac|heating|cooling|air condition"),
    ("cleaning", r"cleaning|cleaner|janitorial"),
    ("landscaping", r"landscaping|gardening|lawn"),
    ("moving", r"moving|mover|relocation"),
    ("photography", r"photography|photographer|camera"),
    ("tutoring", r"tutoring|tutor|teaching|education"),
    ("web_development", r"web\s*development|programming|coding|software"),
    ("graphic_design", r"graphic\s*design|designer|illustration"),
    ("writing", r"writing|content|copywriting|editor"),
    ("marketing", r"marketing|seo|social\s*media"),
    ("consulting", r"consulting|consultant|advisory"),
]

# Every whole word of at least this many ASCII letters is also a skill.
LONG_WORD_PATTERN = r"(?U)\b[a-z]{6,}\b"


def skills_from_text(text: Column) -> Column:
    """Distinct skills of a text: keyword skills plus long words.

    ``(?U)`` makes ``\\b`` treat every Unicode letter, digit and underscore
    as a word character. Null text gives an empty array.
    """
    low = F.lower(F.coalesce(text, F.lit("")))
    keyword = F.array_compact(
        F.array(
            *[
                F.when(low.rlike(rf"(?U)\b({pattern})\b"), F.lit(skill))
                for skill, pattern in SKILL_PATTERNS
            ]
        )
    )
    words = F.regexp_extract_all(low, F.lit(LONG_WORD_PATTERN), 0)
    return F.array_distinct(F.concat(keyword, words))


def _string_or_null(v: Column) -> Column:
    """The variant's string value, or null when it is not a JSON string."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _text_skills_if_string(v: Column) -> Column:
    s = _string_or_null(v)
    return F.when(s.isNotNull(), skills_from_text(s)).otherwise(F.array().cast("array<string>"))


def certificate_list(parsed: Column) -> Column:
    """The certificates of a parsed certificates value, as ``array<variant>``.

    An object with a ``certificates`` key gives that key's array (nothing if
    it is not an array); another object is one certificate; an array is the
    list itself; anything else gives nothing.
    """
    kind = F.schema_of_variant(parsed)
    as_map = F.try_variant_get(parsed, "$", "map<string,variant>")
    wrapped = F.try_variant_get(parsed, "$.certificates", "array<variant>")
    empty = F.array().cast("array<variant>")
    return (
        F.when(
            kind.startswith("OBJECT"),
            F.when(
                F.map_contains_key(as_map, F.lit("certificates")),
                F.coalesce(wrapped, empty),
            ).otherwise(F.array(parsed)),
        )
        .when(kind.startswith("ARRAY"), F.try_variant_get(parsed, "$", "array<variant>"))
        .otherwise(empty)
    )


def certificate_skills(certificates: Column) -> Column:
    """Sorted distinct skills named by a certificates JSON text.

    For an object certificate: text skills of ``name`` and ``description``
    when they are strings, plus each string element of its ``skills`` array
    kept verbatim. For a string certificate: its text skills. Elements of
    other types, and malformed JSON, contribute nothing.
    """
    parsed = F.try_parse_json(certificates)

    def per_certificate(e: Column) -> Column:
        kind = F.schema_of_variant(e)
        listed = F.coalesce(
            F.try_variant_get(e, "$.skills", "array<variant>"), F.array().cast("array<variant>")
        )
        verbatim = F.array_compact(F.transform(listed, _string_or_null))
        from_object = F.concat(
            _text_skills_if_string(F.try_variant_get(e, "$.name", "variant")),
            _text_skills_if_string(F.try_variant_get(e, "$.description", "variant")),
            verbatim,
        )
        return (
            F.when(kind.startswith("OBJECT"), from_object)
            .when(kind == "STRING", _text_skills_if_string(e))
            .otherwise(F.array().cast("array<string>"))
        )

    skills = F.flatten(F.transform(certificate_list(parsed), per_certificate))
    return F.coalesce(F.array_sort(F.array_distinct(skills)), F.array().cast("array<string>"))
