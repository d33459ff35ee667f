"""Tests for the feed and record audits, using synthetic rows and hand-computed results."""

from pollhouse.functions.times import to_epoch_seconds
from pollhouse.jobs.feeds import CPU, RESPONSE, TRAFFIC
from pollhouse.plans.freshness import diagnose_placeholders, measure_freshness
from pollhouse.plans.record_audits import count_ticket_defects, find_spelling_variants
from pollhouse.plans.sites import find_tickets_without_site, match_outages_to_tickets
from pollhouse.settings import DEFAULTS
from tests.building import DAY, HOUR, at, network, table
from tests.comparing import assert_rows_equal

SAMPLE_COLUMNS = "node_id sample_ts"
TICKET_VERSION_COLUMNS = "incident_number last_modified_date organization"


def test_freshness_counts_each_entity_once_at_lookback_boundaries():
    samples = [
        (1, at(-359)),
        (1, at(-359)),
        (1, at(361)),
        (2, at(-360)),
        (3, at(360)),
        (9, at(0)),
    ]
    inputs = network(
        [1, 2, 3], [], cpu_samples=table("cpu_samples", SAMPLE_COLUMNS, *samples)
    )
    expected = [("AZUL", 3, 1, 1, at(-359)), (None, 1, 1, 0, at(0))]
    assert_rows_equal(measure_freshness(CPU, inputs, DEFAULTS), expected)


def test_diagnoses_each_reason_for_missing_node_samples():
    responses = [(1, at(-9)), (3, at(1)), (4, at(-360)), (5, at(-9)), (6, at(-9))]
    inputs = network(
        own=range(2, 7),
        catalogued=range(1, 7),
        response_samples=table("response_samples", SAMPLE_COLUMNS, *responses),
        cpu_samples=table("cpu_samples", SAMPLE_COLUMNS, (5, at(-159)), (6, at(-158))),
    )
    expected = [
        (1, "other_tenant", at(-9)),
        (2, "never_sampled", None),
        (3, "only_later_samples", None),
        (4, "stale", at(-360)),
        (5, "no_cpu_sample", at(-9)),
    ]
    assert_rows_equal(diagnose_placeholders(RESPONSE, inputs, DEFAULTS), expected)


def test_diagnoses_interface_reporting_under_another_node():
    inputs = network(
        own=[1],
        catalogued=[1],
        interface_catalog=table("interface_catalog", "", (10, 1)),
        traffic_samples=table(
            "traffic_samples", f"interface_id {SAMPLE_COLUMNS}", (10, 2, at(-9))
        ),
    )
    assert_rows_equal(
        diagnose_placeholders(TRAFFIC, inputs, DEFAULTS),
        [(1, 10, "filed_elsewhere", at(-9))],
    )


def test_spelling_variants_differ_only_in_case_accents_or_surrounding_spaces():
    names = ["AZUL", "azul", "azul", "AZUL ", "AZULEJO", None]
    tickets = [
        ("a", 1, "Azul-Norte", "causa de falla", "Revisión"),
        ("b", 1, "AZUL NORTE", "Solicitud", "Física"),
    ]
    category_columns = "resolution_category resolution_category_tier_2"
    inputs = {
        "node_properties": table("node_properties", "", *enumerate(names)),
        "help_desk": table(
            "help_desk", f"{TICKET_VERSION_COLUMNS} {category_columns}", *tickets
        ),
    }
    expected = [
        ("customer_name", "azul", "AZUL", 2),
        ("customer_name", "AZUL ", "AZUL", 1),
        ("organization", "Azul-Norte", "AZUL-NORTE", 1),
        ("resolution_category", "causa de falla", "Causa de falla", 1),
        ("resolution_category_tier_2", "Revisión", "Revision", 1),
    ]
    assert_rows_equal(find_spelling_variants(inputs, DEFAULTS), expected)


def test_overlapping_site_outages_merge_and_match_first_ticket_within_an_hour():
    states = [
        (1, 0, 0.0),
        (2, 60, 0.0),
        (1, 120, 100.0),
        (2, 180, 100.0),
        (1, DAY, 0.0),
    ]
    samples = (
        (node_id, at(offset), availability) for node_id, offset, availability in states
    )
    submit_offsets = {
        "early": -1,
        "foreign": 5,
        "first": 90,
        "second": 91,
        "late": DAY + HOUR + 1,
    }
    tickets = (
        (
            name,
            1,
            "ROJO" if name == "foreign" else "AZUL",
            to_epoch_seconds(at(offset)),
            "ID 104",
        )
        for name, offset in submit_offsets.items()
    )
    inputs = {
        "response_samples": table(
            "response_samples", f"{SAMPLE_COLUMNS} availability", *samples
        ),
        "node_catalog": table("node_catalog", "", (1, 104), (2, 104)),
        "help_desk": table(
            "help_desk",
            f"{TICKET_VERSION_COLUMNS} submit_date detailed_description",
            *tickets,
        ),
    }
    expected = [
        (104, at(0), at(180), 2, "first", 90.0),
        (104, at(DAY), at(DAY), 1, None, None),
    ]
    assert_rows_equal(match_outages_to_tickets(inputs, DEFAULTS), expected)


def test_reports_each_reason_for_missing_site_id():
    versions_df = table(
        "help_desk",
        f"{TICKET_VERSION_COLUMNS} detailed_description",
        ("zeros", 1, "AZUL", "ID 000, quizá 104"),
        ("far", 1, "AZUL", "ID sin numero aqui 100055"),
        ("blank", 1, "AZUL", None),
        ("mended", 1, "AZUL", "nada"),
        ("mended", 2, "AZUL", "ID 007"),
        ("moved", 1, "AZUL", "nada"),
        ("moved", 2, "ROJO", "nada"),
    )
    result_df = find_tickets_without_site(versions_df, ["AZUL"]).select(
        "incident_number", "reason", "candidates"
    )
    no_digits_rows = [("far", "no_digits", "100055"), ("blank", "no_digits", None)]
    assert_rows_equal(result_df, [("zeros", "only_zeros", "000 104"), *no_digits_rows])


def test_counts_defects_by_type_and_each_ticket_once_in_total():
    category_columns = "resolution_category_tier_2 resolution_category"
    versions_df = table(
        "help_desk",
        f"{TICKET_VERSION_COLUMNS} detailed_description {category_columns} impact submit_date closed_date",
        ("sound", 1, "AZUL", "ID 1", "Física", "Causa de falla", 2000, 5, 9),
        ("site", 1, "AZUL", "ID 000", "Física", "Causa de falla", 2000, 5, 9),
        ("fault", 1, "AZUL", "ID 1", "Fisica", "Causa de falla", 2000, 5, 9),
        ("type", 1, "AZUL", "ID 1", "Física", "Solicitud", 3000, 5, 9),
        ("impact", 1, "AZUL", "ID 1", "Física", "Causa de falla", 4000, 5, 9),
        ("reversed", 1, "AZUL", "ID 1", "Física", "Causa de falla", 2000, 9, 5),
        ("open", 1, "AZUL", "ID 1", None, "Causa de falla", 2000, 5, None),
        ("foreign", 1, "ROJO", None, None, None, None, None, None),
    )
    assert_rows_equal(
        count_ticket_defects(versions_df, ["AZUL"]), [(7, 6, 1, 2, 1, 1, 2)]
    )
