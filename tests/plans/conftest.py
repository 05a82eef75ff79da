"""Fixtures for a synthetic data lake small enough to verify every result by hand."""

import shutil
from decimal import Decimal

import pytest

from forecourt.sources.lake import LakeExport
from forecourt.sources.tables import STAR_TABLES
from tests.support.exports import FRIDAY, MONDAY, TUESDAY, make_lake_row, write_export


def _make_sale(day, sale_id, customer_id, model_id):
    return make_lake_row(
        day, id=sale_id, customer_id=customer_id, model_id=model_id, amount=Decimal(100)
    )


@pytest.fixture(scope="session")
def showroom_export(tmp_path_factory):
    """Write the showroom test export.

    Sale 2 has a returning customer, sale 4 has a null customer, and review 1 is loaded before
    its customer record.
    """
    return write_export(
        tmp_path_factory.mktemp("showroom"),
        lake_customers=[
            make_lake_row(FRIDAY, id=1, customer_name="Ada"),
            make_lake_row(MONDAY, id=2, customer_name="Bo"),
            make_lake_row(MONDAY, id=2, customer_name="Bo"),
        ],
        lake_car_models=[
            make_lake_row(FRIDAY, id=1, model_name="Orla"),
            make_lake_row(MONDAY, id=1, model_name="Orla II"),
        ],
        lake_transactions=[
            _make_sale(FRIDAY, 1, customer_id=1, model_id=1),
            _make_sale(MONDAY, 2, customer_id=1, model_id=1),
            _make_sale(MONDAY, 3, customer_id=2, model_id=1),
            _make_sale(MONDAY, 4, customer_id=None, model_id=1),
            _make_sale(TUESDAY, 1, customer_id=1, model_id=1),
        ],
        lake_reviews=[
            make_lake_row(
                FRIDAY, id=1, customer_id=2, model_id=1, rating=2, comment="too loud"
            ),
            make_lake_row(
                FRIDAY, id=2, customer_id=1, model_id=1, rating=5, comment="too good"
            ),
            make_lake_row(MONDAY, id=3, customer_id=3, model_id=1, rating=4),
        ],
    )


@pytest.fixture(scope="session")
def showroom_original(spark, showroom_export, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    return LakeExport(spark, showroom_export).restore(*STAR_TABLES, root=root)


@pytest.fixture
def showroom(showroom_original, lake):
    """Return a copy of the showroom lake that the test can safely modify."""
    shutil.copytree(showroom_original.root, lake.root)
    return lake
