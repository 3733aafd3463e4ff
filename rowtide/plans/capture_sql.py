"""Reference SQL for ``capture``. Results that require Avro decoding cannot be expressed in SQL."""

from rowtide.plans.common_sql import ADDRESS_VALUES

CHANGE_ROWS_DATABASE_APPEND = f"""
SELECT op, after.id, {ADDRESS_VALUES}, epoch_ms(ts_ms) AS ts FROM address_changes"""
