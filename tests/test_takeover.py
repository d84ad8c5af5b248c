"""The taken-over serving tables equal a plain merge of stored rows and unread messages."""

import os

from edupulse.plans import answers, pages
from edupulse.streaming import takeover_app
from tests.oracle import rows_of_spark


def test_stored_rows_can_be_read_before_the_first_message(spark, tmp_path):
    stored = takeover_app.stored_relations(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    tables = takeover_app.TakenOverTables(spark, str(tmp_path))
    tables.take_over(stored)
    for name, rows in tables.read().items():
        if name != "page_jump_rate":
            assert rows_of_spark(rows.select(*stored[name].columns)) == rows_of_spark(stored[name])
