"""Names and explicit schemas for all input datasets."""

UK = "uk"
OFAC = "ofac"
LIST_NAMES = (UK, OFAC)
OTHER_LIST = {UK: OFAC, OFAC: UK}

ENTITY = "Entity"
INDIVIDUAL = "Individual"
MATCHED_TYPES = (ENTITY, INDIVIDUAL)

# Watchlist record fields that follow the ID.
RECORD_FIELDS = {
    "type": "string",
    "name": "string",
    "aliases": "array<struct<type:string,value:string>>",
    "addresses": "array<struct<country:string,postal_code:string,value:string>>",
    "id_numbers": "array<struct<comment:string,value:string>>",
    "nationality": "array<string>",
    "place_of_birth": "string",
    "position": "string",
    "reported_dates_of_birth": "array<string>",
}
RECORD_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items()
)
UNMATCHED_FIELDS = ("id_numbers", "position")
ADDRESS_PARTS = ("country", "value", "postal_code")

# The UK list publishes string IDs; OFAC publishes numeric IDs.
LIST_SCHEMAS = {UK: f"id string, {RECORD_DDL}", OFAC: f"id bigint, {RECORD_DDL}"}

_CHANGE_DDL = "change_id bigint, change_kind string, published_at timestamp, received_at timestamp"

TABLE_SCHEMAS = {
    "uk_list": LIST_SCHEMAS[UK],
    "ofac_list": LIST_SCHEMAS[OFAC],
    "uk_changes": f"{_CHANGE_DDL}, {LIST_SCHEMAS[UK]}",
    "ofac_changes": f"{_CHANGE_DDL}, {LIST_SCHEMAS[OFAC]}",
    "list_lines": "line_id bigint, list_name string, file_name string, line_text string",
    "screening_requests": (
        "request_id bigint, requester_id bigint, requested_at timestamp, received_at timestamp, "
        "type string, name string, date_of_birth string, country string"
    ),
    "match_reviews": (
        "review_id bigint, uk_id string, ofac_id bigint, reviewed_at timestamp, confirmed boolean"
    ),
    "country_names": "spelling string, country_code string, spelling_kind string",
}

# Composite keys for a listed party (entity or individual) and for a cross-list pair.
PARTY_KEY = ["list_name", "type", "id"]
PAIR_KEY = ["type", "uk_id", "ofac_id"]
