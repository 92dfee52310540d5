"""Features and skills of providers, worked out by hand on a few rows."""

from __future__ import annotations

import pytest

from localmatch.operators.providers import (
    provider_features_batch,
    provider_profile_features,
    provider_skills,
)


@pytest.fixture(scope="module")
def tables(spark):
    providers = spark.createDataFrame(
        [
            (1, "One", "Repair", None, True, 45.0, 9.0, '[{"name": "x", "skills": ["Tiling", "Zinc work"]}]'),
            (2, "Two", None, 4, None, 45.0, None, None),
            (3, "Three", "Care", 0, False, None, None, "[broken"),
        ],
        "id long, business_name string, category string, employee_count int, is_approved boolean,"
        " latitude double, longitude double, certificates string",
    )
    services = spark.createDataFrame(
        [(10, 1, True), (11, 1, False), (12, 2, None), (13, None, True)],
        "id long, provider_id long, is_active boolean",
    )
    bookings = spark.createDataFrame(
        [(1, 10, "completed", 4), (2, 10, "pending", None), (3, 11, "completed", 1), (4, 12, "x", 5), (5, None, "x", 2)],
        "id long, service_id long, status string, seeker_rating int",
    )
    employees = spark.createDataFrame(
        [
            (1, 1, True, ["Tiling", "tiling ", "", None]),
            (2, 1, False, ["Paint"]),
            (3, 1, None, ["Paint", "Glass"]),
            (4, 2, True, None),
            (5, None, True, ["Lost"]),
            (6, 1, True, ["Tiling"]),
        ],
        "id long, organization_id long, is_active boolean, skills array<string>",
    )
    return providers, services, bookings, employees


def test_ranking_features_count_active_services_and_employees(tables):
    found = {r.provider_id: r for r in provider_features_batch(*tables).collect()}
    assert set(found) == {1, 2, 3}
    one, two, three = found[1], found[2], found[3]
    assert (one.service_count, one.request_count, one.avg_rating) == (1, 2, 4.0)
    assert (two.service_count, two.request_count, two.avg_rating) == (0, 0, 0.0)
    assert (one.employee_count, two.employee_count, two.is_approved) == (0, 4, None)
    assert (one.latitude, one.longitude, two.latitude) == (45.0, 9.0, None)
    assert (one.has_certificates, two.has_certificates, three.has_certificates) == (True, False, False)
    assert one.certificate_skills == ["Tiling", "Zinc work"]
    assert one.employee_skills == ["", "Tiling", "tiling "]
    assert two.employee_skills == three.certificate_skills == []


def test_profile_features_count_everything_but_empty_skills(tables):
    found = {r.provider_id: r for r in provider_profile_features(*tables).collect()}
    one, two = found[1], found[2]
    assert (one.service_count, one.request_count, one.avg_rating) == (2, 3, 2.5)
    assert (two.service_count, two.request_count, two.avg_rating) == (1, 1, 5.0)
    assert one.employee_skills == ["Glass", "Paint", "Tiling", "tiling "]


def test_skills_unite_certificates_and_active_employees(tables):
    found = {r.provider_id: (r.skills, r.skill_count) for r in provider_skills(tables[0], tables[3]).collect()}
    assert found == {1: (["", "Tiling", "Zinc work", "tiling "], 4), 2: ([], 0), 3: ([], 0)}
