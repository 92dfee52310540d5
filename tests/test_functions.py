"""Worked examples of the column functions: distances, rounding, skills, JSON flags."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from localmatch.functions.geo import cosine_law_km, geodesic_km, round_half_up
from localmatch.functions.json import (
    has_certificates_array,
    has_certificates_truthy,
    provider_id_fields,
)
from localmatch.functions.skills import certificate_skills, skills_from_text


def one(spark, expr, schema="x int", row=(1,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_distance_nulls_and_identity(spark):
    assert one(spark, cosine_law_km(F.lit(None).cast("double"), F.lit(1.0), F.lit(1.0), F.lit(1.0))) is None
    # The law of cosines loses precision for coincident points, by design of the formula.
    assert one(spark, cosine_law_km(F.lit(10.0), F.lit(20.0), F.lit(10.0), F.lit(20.0))) < 1e-3
    assert one(spark, geodesic_km(F.lit(10.0), F.lit(20.0), F.lit(10.0), F.lit(20.0))) == 0.0


def test_geodesic_known_value(spark):
    # One degree of latitude at the equator on WGS84 is 110.574 km.
    d = one(spark, geodesic_km(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)))
    assert d == pytest.approx(110.574, rel=5e-4)
    # One degree of longitude at the equator is 111.320 km.
    d = one(spark, geodesic_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)))
    assert d == pytest.approx(111.320, rel=5e-4)


@pytest.mark.parametrize("x,n,expected", [(2.675, 2, 2.68), (0.0625, 3, 0.063), (0.9675, 3, 0.968),
                                          (1.0, 3, 1.0), (0.12345, 4, 0.1235)])
def test_round_half_up(spark, x, n, expected):
    assert one(spark, round_half_up(F.lit(x), n)) == pytest.approx(expected, abs=1e-12)


def test_skills_from_text_example(spark):
    text = "Professional plumber with 10 years experience in pipe fitting"
    got = one(spark, F.array_sort(skills_from_text(F.lit(text))))
    assert got == ["experience", "fitting", "plumber", "plumbing", "professional"]


def test_skills_from_text_unicode_boundaries(spark):
    got = one(spark, skills_from_text(F.lit("Réparation de tuyauterie; WEB   Development")))
    assert "paration" not in got and "éparation" not in got
    assert "web_development" in got and "development" in got


def test_certificate_skills_wrapped_form(spark):
    # Certificates made up for the test.
    certs = (
        '{"certificates": [{"name": "Licensed Plumber", "skills": ["Pipe Installation", "Leak Repair"]},'
        ' {"name": "Electrical Safety", "description": "Certified wiring professional"}]}'
    )
    got = one(spark, certificate_skills(F.lit(certs)))
    assert got == sorted(["Leak Repair", "Pipe Installation", "certified", "electrical", "licensed",
                          "plumber", "plumbing", "professional", "safety", "wiring"])


# Certificate texts made up for the test, malformed ones included on purpose.
@pytest.mark.parametrize(
    "certs,expected",
    [
        (None, []),
        ("[]", []),
        ('{"certificates": 5}', []),
        ('[{"name": "x"', []),
        ("12", []),
        ('[7, "camera work", {"name": 3, "skills": ["Ok", 4]}]', ["Ok", "camera", "photography"]),
        ('{"name": "Tutor", "description": null}', ["tutoring"]),
    ],
)
def test_certificate_skills_odd_shapes(spark, certs, expected):
    assert one(spark, certificate_skills(F.lit(certs).cast("string"))) == expected


@pytest.mark.parametrize(
    "text,truthy,array",
    [
        (None, False, False), ("[]", False, False), ("{}", False, False), ('""', False, False),
        ("0", False, False), ("false", False, False), ("null", False, False), ("[1]", True, True),
        ('"x"', True, False), ("1.5", True, False), ("true", True, False), ('{"a": 1}', True, False),
        ('{"certificates": []}', True, False), ("[{", False, False),
    ],
)
def test_certificate_flags(spark, text, truthy, array):
    col = F.lit(text).cast("string")
    assert one(spark, has_certificates_truthy(col)) is truthy
    assert one(spark, has_certificates_array(col)) is array


# Activity metadata made up for the test, malformed ones included on purpose.
@pytest.mark.parametrize(
    "meta,pid,text",
    [
        ('{"provider_id": 5}', 5, "5"), ('{"provider_id": "0123"}', 123, "0123"),
        ('{"provider_id": "-7"}', -7, "-7"), ('{"provider_id": "1e3"}', None, None),
        ('{"provider_id": 1e3}', None, None), ('{"provider_id": 12.5}', None, None),
        ('{"provider_id": 99999999999999999999}', None, None), ('{"provider_id": "abc"}', None, None),
        ('{"provider_id": ""}', None, None), ('{"provider_id": 5, "x": "tr', None, None),
        ('{"filters": {"provider_id": 3}}', None, None), (None, None, None),
        ('{"provider_id": 0}', 0, "0"),
    ],
)
def test_activity_provider_id(spark, meta, pid, text):
    got_id, got_text = provider_id_fields(F.lit(meta).cast("string"))
    row = spark.range(1).select(got_id.alias("a"), got_text.alias("b")).first()
    assert (row["a"], row["b"]) == (pid, text)
