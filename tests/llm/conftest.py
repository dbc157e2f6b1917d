"""Makes small tables from rows."""

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    def make(rows, columns="doc_id long, text string, source string, lang string"):
        width = columns.count(",") + 1
        return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], columns)

    return make
