"""DuckDB reference SQL for testing the `tables` jobs."""

STAFF_BY_DEPARTMENT = "SELECT name, age, department FROM staff_members JOIN staff_departments USING (name)"

USERS = "SELECT id, name, email, category, section FROM user_accounts"

PARTITIONED_USERS = """
SELECT id, name, email, nullif(category, '') AS category, nullif(section, '') AS section FROM user_accounts
"""

MERGED_USERS = f"""
{USERS} WHERE id NOT IN (SELECT id FROM user_changes)
UNION ALL
SELECT id, name, email, category, section FROM user_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_kind <> 'delete'
"""

OWN_AND_IMPORTED_USERS = f"""
SELECT *, 'own' AS origin FROM ({PARTITIONED_USERS})
UNION ALL
SELECT id, name, email, nullif(category, ''), nullif(section, ''), 'adopted'
FROM user_changes WHERE change_kind <> 'delete'
"""

USER_VERSIONS = f"""
WITH events AS (
    SELECT *, NULL::TIMESTAMP AS valid_from, 'account' AS change_kind FROM ({USERS})
    UNION ALL
    SELECT id, name, email, category, section, changed_at, change_kind FROM user_changes
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to FROM events
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS version_no,
    name, email, category, section, valid_from, valid_to
FROM periods WHERE change_kind <> 'delete'
"""
