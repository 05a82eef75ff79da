import re

import pytest

from forecourt.plans.quality.profiles import profile_columns
from forecourt.plans.quality.queries import customer_identity_clusters
from forecourt.plans.quality.repeats import identity_clusters
from forecourt.plans.quality.validation import validate
from forecourt.sources.database import DatabaseExport
from forecourt.sources.tables import CAR_MODELS, TRANSACTIONS, SchemaMismatchError
from tests.support.brute_force import groups_of
from tests.support.rows import create_df, run_sql, to_multiset, values


def test_every_row_is_either_accepted_or_quarantined(spark, awkward_export, tmp_path):
    database = DatabaseExport(spark, awkward_export)
    accepted_df, quarantined_df = validate(
        database, TRANSACTIONS, str(tmp_path / "checked")
    )
    assert not accepted_df.isEmpty() and not quarantined_df.isEmpty()
    assert to_multiset(accepted_df) + to_multiset(
        quarantined_df.drop("problems")
    ) == to_multiset(database.read(TRANSACTIONS))


def test_validation_fails_on_type_mismatch(spark, tmp_path):
    schema = "id int, model_name string, description string, price double, specifications string"
    create_df(spark, schema, []).write.parquet(str(tmp_path / "src_car_models.parquet"))
    with pytest.raises(
        SchemaMismatchError, match=r"car_models: price is double, not decimal\(10,2\)$"
    ):
        validate(
            DatabaseExport(spark, str(tmp_path)), CAR_MODELS, str(tmp_path / "checked")
        )


def test_profile_reflects_duplicate_and_null_ids(spark):
    [profile] = profile_columns(
        {"t": create_df(spark, "id bigint", zip([1, 1, 2, None]))}
    ).collect()
    assert (profile.row_count, profile.null_count, profile.distinct_count) == (4, 1, 2)


def test_identity_clusters_match_brute_force_connected_components(spark, export):
    edges = []
    contacts = run_sql(
        export, "SELECT id, email, phone_number FROM src_customers"
    ).fetchall()
    for customer_id, email, phone in contacts:
        edges.append((customer_id, customer_id))
        if "@" in (email or ""):
            edges.append((customer_id, email.strip(" ").encode().lower()))
        if len(digits := re.sub("[^0-9]", "", phone or "")) >= 7:
            edges.append((customer_id, digits))
    clusters = [
        [node for node in component if isinstance(node, int)]
        for component in groups_of(edges)
    ]
    expected = [
        (member, min(cluster), len(cluster))
        for cluster in clusters
        for member in cluster
    ]
    assert to_multiset(customer_identity_clusters(spark, export)) == to_multiset(
        expected
    )


def test_transitive_email_and_phone_matches_form_one_cluster(spark):
    # These contact details are synthetic.
    contacts = [
        (n, f"{n // 2}@example.com", f"555-{(n + 1) // 2:04d}") for n in range(1, 41)
    ]
    customers_df = create_df(
        spark, "id bigint, email string, phone_number string", contacts
    )
    assert values(identity_clusters(customers_df), "cluster_id") == [1] * len(contacts)
