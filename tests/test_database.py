"""Tests for JDBC loading and extraction against an embedded database."""

import pytest
from orderlake.schemas import RAW_SCHEMAS
from orderlake.sources import database as jdbc
from orderlake.sources.database import Database, session_database


@pytest.fixture
def database(spark):
    with session_database(spark) as database:
        yield database


def test_jdbc_url_with_unsupported_identifier_quoting_is_rejected_before_connecting(
    spark,
):
    with pytest.raises(ValueError, match="jdbc:mysql:"):
        Database(spark, "jdbc:mariadb://shop.example/source")
    assert (
        Database(spark, "jdbc:mysql://shop.example/source?permitMysqlScheme")._quoted(
            "order_id"
        )
        == "`order_id`"
    )
