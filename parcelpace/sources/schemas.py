"""Declared schemas of the operational tables. Timestamps are in UTC."""

PARCELS = "shipping_shippingitem"
TIMETABLE = "shipping_shippingitemtimetable"
CONTAINERS = "shipping_container"
SECTORS = "location_sector"
ADDRESSES = "location_address"
PICKUP_BATCHES = "route_pickupbatch"
ORDERS = "order_order"
SHOPS = "shop_shop"
DISPATCHES = "dispatch_dispatch"
SCHEDULES = "dispatch_schedule"
ACCOUNTS = "auth_user"
PROFILES = "user_profile_rider"
SCHEDULE_TYPES = "dispatch_scheduletype"

# Only columns named id are guaranteed unique and non-null. Foreign keys may be orphaned.
COLUMNS = {
    PARCELS: {
        "id": "bigint",
        "uuid": "string",
        "tracking_number": "string",
        "order_id": "bigint",
        "shipping_container_id": "bigint",
        "designated_sector_id": "bigint",
        "address_id": "bigint",
        "pickup_batch_id": "bigint",
    },
    TIMETABLE: {
        "shipping_item_id": "bigint",
        "timestamp_created": "timestamp_ntz",
        "timestamp_boxassigned": "timestamp_ntz",
        "timestamp_outfordelivery": "timestamp_ntz",
        "timestamp_delivery_complete": "timestamp_ntz",
        "timestamp_delivery_incomplete": "timestamp_ntz",
    },
    CONTAINERS: {"id": "bigint", "user_id": "bigint", "container_class": "string"},
    SECTORS: {"id": "bigint", "code": "string", "allowed": "int"},
    ADDRESSES: {"id": "bigint"},
    PICKUP_BATCHES: {"id": "bigint"},
    ORDERS: {"id": "bigint", "shop_id": "bigint", "metadata": "string"},
    SHOPS: {"id": "bigint"},
    DISPATCHES: {
        "schedule_id": "bigint",
        "requested_date": "date",
        "dispatch_status": "string",
        "sector_list": "string",
    },
    SCHEDULES: {"id": "bigint", "rider_id": "bigint", "bunny_color": "string"},
    ACCOUNTS: {"id": "bigint", "uuid": "string"},
    PROFILES: {"user_id": "bigint", "fullname": "string"},
}

# Maps each foreign key to the table whose id it references. sector_list uses its first element.
FOREIGN_KEYS = {
    PARCELS: {
        "order_id": ORDERS,
        "shipping_container_id": CONTAINERS,
        "designated_sector_id": SECTORS,
        "address_id": ADDRESSES,
        "pickup_batch_id": PICKUP_BATCHES,
    },
    TIMETABLE: {"shipping_item_id": PARCELS},
    CONTAINERS: {"user_id": ACCOUNTS},
    ORDERS: {"shop_id": SHOPS},
    DISPATCHES: {"schedule_id": SCHEDULES, "sector_list": SECTORS},
    SCHEDULES: {"rider_id": ACCOUNTS},
    PROFILES: {"user_id": ACCOUNTS},
}

# Auxiliary tables, which may be missing from a source.
AUXILIARY_COLUMNS = {SCHEDULE_TYPES: {"schedule_id": "bigint", "driver_type": "string"}}
AUXILIARY_FOREIGN_KEYS = {SCHEDULE_TYPES: {"schedule_id": SCHEDULES}}


def get_column_types(table: str) -> dict[str, str]:
    """Return the data type of each column in a main or auxiliary table."""
    return (COLUMNS | AUXILIARY_COLUMNS)[table]


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in get_column_types(table).items()
    )
