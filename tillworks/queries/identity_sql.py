"""DuckDB reference SQL for testing the exact `identity` jobs. Match rules are written as plain theta joins."""


def _json_field_sql(json_col: str, field: str) -> str:
    return f"CASE WHEN json_valid({json_col}) THEN json_extract_string({json_col}, '$.{field}') END"


def _flatten_sql(
    table: str, name_col: str = "name", address_col: str = "address"
) -> str:
    return f"""
    SELECT id, email, {_json_field_sql(name_col, "first_name")} AS first_name, {_json_field_sql(name_col, "last_name")} AS last_name,
        {_json_field_sql(address_col, "address1")} AS address1, {_json_field_sql(address_col, "city")} AS city,
        {_json_field_sql(address_col, "state")} AS state, {_json_field_sql(address_col, "zip")} AS zip, phone_number AS cell_phone
    FROM {table}
    """


_PHONE = """regexp_replace(
    coalesce(nullif(regexp_extract(cell_phone, '[0-9]{3}[-.)][0-9]{3}[-.][0-9]{4}'), ''), cell_phone),
    '[^0-9]', '', 'g')"""
_STREET = "regexp_replace(lower(address1), '[^a-z0-9]', '', 'g')"
_ZIP = "left(trim(lower(zip)), 5)"


def _standardize_sql(table: str) -> str:
    last_name_tokens = "string_split_regex(trim(lower(last_name)), '[^a-z]')"
    return f"""
    SELECT id, trim(email) AS email, string_split_regex(trim(lower(first_name)), '[^a-z]')[1] AS first_name,
        coalesce({last_name_tokens}[2], {last_name_tokens}[1]) AS last_name, {_STREET} AS address1,
        trim(lower(city)) AS city, trim(lower(state)) AS state, {_ZIP} AS zip, {_PHONE} AS cell_phone
    FROM ({_flatten_sql(table)})
    """


def _raw_records_sql(table: str) -> str:
    return f"""
    SELECT * REPLACE (trim(email) AS email, replace(address1, ' ', '') AS address1)
    FROM ({_flatten_sql(table, "lower(name)", "lower(address)")})
    """


_RAW_CONSUMERS = _raw_records_sql("consumer_identities")

_MATCH_CONDITIONS = {
    "address": """c.address1 <> '' AND contains(p.address1, c.address1)
        AND ((c.city = p.city AND c.state = p.state AND c.city <> '' AND c.state <> '')
             OR (c.zip = p.zip AND c.zip <> ''))""",
    "email": "c.email = p.email AND c.email <> ''",
    "name": "c.first_name = p.first_name AND c.last_name = p.last_name AND '' NOT IN (c.first_name, c.last_name)",
    "phone": "c.cell_phone <> '' AND contains(p.cell_phone, c.cell_phone)",
}


def _matches_sql(
    *rules: str, consumers: str = _RAW_CONSUMERS, partners: str = "partner_identities"
) -> str:
    joins = " UNION ALL ".join(
        f"SELECT c.id AS omni_id, p.id AS partner_id, '{rule}' AS match_type FROM c JOIN p ON {_MATCH_CONDITIONS[rule]}"
        for rule in rules or _MATCH_CONDITIONS
    )
    return f"WITH c AS MATERIALIZED ({consumers}), p AS MATERIALIZED ({_standardize_sql(partners)}) {joins}"


def _match_detail_sql(matches_sql: str) -> str:
    return f"""
    SELECT omni_id, partner_id, string_agg(match_type, ',' ORDER BY match_type) AS match_elements
    FROM ({matches_sql}) GROUP BY ALL
    """


def _match_summary_sql(matches_sql: str) -> str:
    return f"""
    SELECT match_elements, count(DISTINCT omni_id) AS omni_id_count,
        count(DISTINCT partner_id) AS partner_id_count
    FROM ({_match_detail_sql(matches_sql)}) GROUP BY ALL
    """


_RECORDS = """
SELECT 'consumer' AS party, * FROM consumer_identities UNION ALL SELECT 'partner', * FROM partner_identities
"""
FLAT_RECORDS = f"""
SELECT 'consumer' AS party, * FROM ({_flatten_sql("consumer_identities")})
UNION ALL SELECT 'partner', * FROM ({_flatten_sql("partner_identities")})
"""
CONTACTS = f"""
SELECT party, id, 'email' AS id_type, sha256(trim(email)) AS id_value FROM ({FLAT_RECORDS}) WHERE trim(email) <> ''
UNION ALL SELECT party, id, 'phone', {_PHONE} FROM ({FLAT_RECORDS}) WHERE {_PHONE} <> ''
"""
_ID_COUNTS = """count(DISTINCT id) FILTER (party = 'consumer') AS consumer_ids,
    count(DISTINCT id) FILTER (party = 'partner') AS partner_ids"""

CONSUMER_IDENTIFIERS = """
SELECT id AS omni_id, unnest(['email', 'name', 'address', 'phone']) AS id_type,
    unnest([sha256(trim(email)), lower(name), lower(address), phone_number]) AS id_value
FROM consumer_identities
"""
FLAT_PARTNERS = f"SELECT id AS account_id, * EXCLUDE (id) FROM ({_flatten_sql('partner_identities')})"
STANDARDIZED_PARTNERS = f"""
SELECT id AS partner_id, sha256(email) AS email, * EXCLUDE (id, email) FROM ({_standardize_sql("partner_identities")})
"""

ADDRESS_MATCHES = _matches_sql("address")
EMAIL_MATCHES = _matches_sql("email")
NAME_MATCHES = _matches_sql("name")
PHONE_MATCHES = _matches_sql("phone")
ALL_MATCHES = _matches_sql()
MATCH_DETAIL = _match_detail_sql(ALL_MATCHES)
ADDRESS_SUMMARY = _match_summary_sql(ADDRESS_MATCHES)
ALL_RULES_SUMMARY = _match_summary_sql(ALL_MATCHES)
SYMMETRIC_DETAIL = _match_detail_sql(
    _matches_sql(consumers=_standardize_sql("consumer_identities"))
)
DUPLICATE_ACCOUNTS = _match_detail_sql(
    f"SELECT DISTINCT * FROM ({_matches_sql(partners='consumer_identities')}) WHERE omni_id <> partner_id"
)
RULE_COUNTS = f"""
SELECT omni_id, partner_id, count(DISTINCT match_type)::INTEGER AS rule_count FROM ({ALL_MATCHES}) GROUP BY ALL
"""

BEST_PARTNERS = f"""
SELECT *, count(*) OVER (PARTITION BY omni_id) AS candidate_count FROM ({RULE_COUNTS})
QUALIFY row_number() OVER (PARTITION BY omni_id ORDER BY rule_count DESC, partner_id) = 1
"""

MATCH_RATES = f"""
SELECT *, matched_count / consumer_count AS match_rate FROM (
    SELECT nullif(trim(lower(state)), '') AS state, count(DISTINCT id) AS consumer_count,
        count(DISTINCT id) FILTER (id IN (SELECT omni_id FROM ({ALL_MATCHES}))) AS matched_count
    FROM ({_RAW_CONSUMERS}) GROUP BY 1)
"""

UNMATCHED_IDS = f"""
SELECT party, id, count(*) AS record_count
FROM ({_RECORDS})
ANTI JOIN (SELECT unnest(['consumer', 'partner']) AS party, unnest([omni_id, partner_id]) AS id
           FROM ({ALL_MATCHES})) USING (party, id)
GROUP BY ALL
"""

SIGNUP_MATCH_VOLUME = f"""
SELECT match_type, count(omni_id)::DECIMAL(38, 0) AS record_pairs
FROM (SELECT unnest({list(_MATCH_CONDITIONS)}) AS match_type)
LEFT JOIN ({_matches_sql(consumers=_raw_records_sql("consumer_signups"), partners="partner_signups")}) USING (match_type)
GROUP BY match_type
"""

RULE_ACCURACY = f"""
SELECT match_type, count(is_match) AS fired, count(*) FILTER (is_match = 1) AS confirmed,
    confirmed / nullif(fired, 0) AS rule_precision,
    confirmed / (SELECT nullif(count(*), 0) FROM match_reviews WHERE is_match = 1) AS rule_recall
FROM (SELECT unnest({list(_MATCH_CONDITIONS)}) AS match_type)
LEFT JOIN (
    SELECT * FROM (SELECT DISTINCT * FROM ({ALL_MATCHES})) JOIN match_reviews USING (omni_id, partner_id)
    WHERE is_match IN (0, 1)) USING (match_type)
GROUP BY match_type
"""

_FIELD_VALUES = " UNION ALL ".join(
    [
        f"SELECT party, '{field}', false, {field} FROM records"
        for field in ("email", "phone_number")
    ]
    + [
        f"""SELECT party, '{field}', {column} IS NOT NULL AND NOT (json_valid({column}) AND trim({column}) LIKE '{{%'),
            {_json_field_sql(column, field)} FROM records"""
        for column, fields in (
            ("name", "first_name last_name"),
            ("address", "address1 city state zip"),
        )
        for field in fields.split()
    ]
)
FIELD_QUALITY = f"""
WITH records AS ({_RECORDS})
SELECT party, field_name, count(*) FILTER (broken) AS malformed,
    count(*) FILTER (NOT broken AND coalesce(trim(reading), '') = '') AS missing,
    count(*) FILTER (trim(reading) <> '') AS present,
    count(DISTINCT nullif(trim(lower(reading)), '')) AS distinct_values
FROM (
    SELECT party, unnest(string_split('email phone_number first_name last_name address1 city state zip', ' '))
        AS field_name
    FROM (SELECT unnest(['consumer', 'partner']) AS party))
LEFT JOIN ({_FIELD_VALUES}) AS readings (party, field_name, broken, reading) USING (party, field_name)
GROUP BY ALL
"""

SHARED_CONTACTS = f"""
SELECT *, consumer_ids * partner_ids AS id_pairs
FROM (SELECT id_type, id_value, {_ID_COUNTS} FROM ({CONTACTS}) GROUP BY ALL)
WHERE consumer_ids > 1 OR partner_ids > 1
"""

HOUSEHOLDS = f"""
SELECT address1, zip, {_ID_COUNTS}
FROM (SELECT party, id, {_STREET} AS address1, {_ZIP} AS zip FROM ({FLAT_RECORDS}))
WHERE address1 <> '' AND zip <> '' GROUP BY ALL
"""

# DuckDB computes edit distance over bytes, so first map each pair's characters to single-byte characters.
FUZZY_NAME_MATCHES = f"""
WITH names AS (
    SELECT party, id, {_ZIP} AS area,
        regexp_extract_all(trim(lower(first_name)) || ' ' || trim(lower(last_name)), '(?s).') AS letters
    FROM ({FLAT_RECORDS}) WHERE trim(first_name) <> '' AND trim(last_name) <> '' AND trim(zip) <> ''
), pairs AS (
    SELECT c.id AS omni_id, p.id AS partner_id, c.letters AS ours, p.letters AS theirs,
        list_sort(list_distinct(c.letters || p.letters)) AS alphabet
    FROM names c JOIN names p USING (area) WHERE c.party = 'consumer' AND p.party = 'partner')
SELECT omni_id, partner_id,
    min(levenshtein(array_to_string([chr(list_position(alphabet, x)) FOR x IN ours], ''),
                    array_to_string([chr(list_position(alphabet, x)) FOR x IN theirs], '')))::INTEGER
        AS edit_distance
FROM pairs GROUP BY ALL HAVING edit_distance <= 2
"""

CLUSTER_MEMBERS = f"""
WITH RECURSIVE held AS (SELECT party || ':' || id AS member, id_type, id_value FROM ({CONTACTS})),
links AS (SELECT DISTINCT a.member, b.member AS other FROM held a JOIN held b USING (id_type, id_value)),
reached AS (
    SELECT party, id, party || ':' || id AS member FROM ({_RECORDS})
    UNION
    SELECT party, id, other FROM reached JOIN links USING (member))
SELECT party, id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
"""

_GOLDEN_FIELDS = {
    "email": "trim(email)",
    "cell_phone": _PHONE,
    "first_name": "trim(lower(first_name))",
    "last_name": "trim(lower(last_name))",
    "zip": _ZIP,
}
GOLDEN_RECORDS = f"""
WITH records AS MATERIALIZED (SELECT * FROM ({FLAT_RECORDS}) JOIN ({CLUSTER_MEMBERS}) USING (party, id))
SELECT * FROM (SELECT cluster_id, count(*) AS record_count FROM records GROUP BY ALL)
""" + "".join(
    f"""
    LEFT JOIN (
        SELECT cluster_id, vote AS {field} FROM (SELECT cluster_id, {expr} AS vote FROM records)
        WHERE vote <> '' GROUP BY cluster_id, vote
        QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, vote) = 1) USING (cluster_id)
    """ for field, expr in _GOLDEN_FIELDS.items()
)

# Every pair that `approx_similar_identities` may return.
SIMILAR_RECORDS = f"""
WITH texts AS (
    SELECT DISTINCT party, id,
        regexp_replace(lower(first_name || last_name || address1 || city), '[^a-z0-9]', '', 'g') AS text
    FROM ({FLAT_RECORDS}) WHERE '' NOT IN (trim(first_name), trim(last_name), trim(address1), trim(city))
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY party, id, text) AS size
    FROM (SELECT DISTINCT *, unnest([text[i:i + 2] FOR i IN range(1, length(text) - 1)]) AS trigram FROM texts)
), pairs AS (
    SELECT c.id AS omni_id, p.id AS partner_id, count(*) / (c.size + p.size - count(*)) AS similarity
    FROM trigrams c JOIN trigrams p USING (trigram) WHERE c.party = 'consumer' AND p.party = 'partner'
    GROUP BY c.id, c.text, c.size, p.id, p.text, p.size)
SELECT omni_id, partner_id, max(similarity) AS similarity FROM pairs WHERE similarity >= 0.7 GROUP BY ALL
"""
