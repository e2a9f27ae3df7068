"""Schemas for all input and output tables. The terms "club" and "store" are interchangeable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
PRICE = DecimalType(18, 2)
MONEY = DecimalType(38, 9)
EXPORT_MONEY = DecimalType(16, 6)


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend(base: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``base``, overriding the types of matching fields and appending new fields."""
    return record(**{field.name: field.dataType for field in base} | fields)


OFFERS = record(
    offer_id=LONG,
    offer_source=TEXT,
    start_datetime=TIME,
    end_datetime=TIME,
    time_zone=TEXT,
    discount_type=TEXT,
    discount_value=DOUBLE,
    applicable_channel=ArrayType(TEXT),
    club_list=ArrayType(INT),
    labels=ArrayType(TEXT),
)
MEMBER_OFFERS = record(offer_id=LONG, membership_id=TEXT)
OFFER_ITEMS = record(offer_id=LONG, item_number=LONG, product_id=TEXT, item_type=TEXT)
CLUB_OVERRIDES = record(
    offer_id=LONG, club_number=INT, start_datetime=TIME, end_datetime=TIME
)
RETAIL_ACTIONS = record(
    itemnbr=LONG,
    clubnbr=LONG,
    retailtype=TEXT,
    retailamount=PRICE,
    effectivedate=DATE,
    expirationdate=DATE,
)
ITEM_PRODUCTS = record(prod_id=TEXT, item_nbr=LONG)
PRODUCTS = record(prod_id=TEXT, prod_status_cd=TEXT)
RECOMMENDATIONS = record(membership_nbr=LONG, prod_id=TEXT)
OFFER_EXTRACT = record(line_id=LONG, raw_line=TEXT)
GRANT_LOG = record(
    offer_id=LONG,
    membership_id=TEXT,
    change_type=TEXT,
    changed_at=TIME,
    load_id=LONG,
    loaded_at=TIME,
)

SOURCE_TABLES = {
    "offers": OFFERS,
    "member_offers": MEMBER_OFFERS,
    "offer_items": OFFER_ITEMS,
    "club_overrides": CLUB_OVERRIDES,
    "retail_actions": RETAIL_ACTIONS,
    "item_products": ITEM_PRODUCTS,
    "products": PRODUCTS,
    "recommendations": RECOMMENDATIONS,
    "offer_extract": OFFER_EXTRACT,
    "grant_log": GRANT_LOG,
}

JOINED_OFFERS = extend(
    OFFERS,
    item_number=LONG,
    product_id=TEXT,
    item_type=TEXT,
    membership_id=TEXT,
    exclusive_club_number=INT,
    exclusive_club_startdate=TIME,
    exclusive_club_enddate=TIME,
)

ITEM_ENTRY = record(
    itemId=LONG, productId=TEXT, itemType=TEXT, productItemMappingStatus=TEXT
)
OVERRIDE_ENTRY = record(clubNumber=INT, clubStartDate=TEXT, clubEndDate=TEXT)
SAVINGS_HEADER = record(
    savingsId=TEXT,
    savingsType=TEXT,
    startDate=TEXT,
    endDate=TEXT,
    timeZone=TEXT,
    discountType=TEXT,
    basePrice=MONEY,
    discountValue=MONEY,
    applicableChannels=ArrayType(TEXT),
    clubs=ArrayType(INT),
    eventTag=INT,
)
SAVINGS = extend(
    SAVINGS_HEADER,
    members=ArrayType(TEXT),
    items=ArrayType(ITEM_ENTRY),
    clubOverrides=ArrayType(OVERRIDE_ENTRY),
)
# Each daily folder is partitioned by feed and batch.
PARTITIONED_SAVINGS = extend(SAVINGS, feed=TEXT, batch=TEXT)
SAVINGS_PART = extend(SAVINGS, partNumber=INT, partCount=INT)

CLEARANCE_BY_PRODUCT = extend(
    SAVINGS,
    basePrice=TEXT,
    discountValue=TEXT,
    itemId=LONG,
    productId=TEXT,
    ProductCount=LONG,
    productItemMappingStatus=TEXT,
)
CLEARANCE_TYPED_EXPORT = extend(
    CLEARANCE_BY_PRODUCT,
    basePrice=EXPORT_MONEY,
    discountValue=EXPORT_MONEY,
    items=ArrayType(extend(ITEM_ENTRY, itemId=INT)),
    itemId=INT,
    ProductCount=INT,
)
OFFER_HEADER_EXPORT = extend(SAVINGS_HEADER, basePrice=DOUBLE, discountValue=DOUBLE)
FLAT_OFFER_EXPORT = record(
    savingsId=TEXT,
    savingsType=TEXT,
    startDate=TEXT,
    endDate=TEXT,
    timeZone=TEXT,
    discountType=TEXT,
    discountValue=DOUBLE,
    applicableChannels=ArrayType(TEXT),
    clubs=ArrayType(INT),
    exclusiveClubStartDate=TEXT,
    exclusiveClubEndDate=TEXT,
    labels=ArrayType(TEXT),
    eventTag=INT,
    basePrice=DOUBLE,
    itemId=LONG,
    productId=TEXT,
    itemType=TEXT,
    clubNumber=INT,
    productItemMappingStatus=TEXT,
)

MEMBER_CID_TABLE = extend(RECOMMENDATIONS, cid=LONG)
PAYLOAD_ITEM = record(
    ipi=DOUBLE,
    lpq=DOUBLE,
    tot_ord=INT,
    id=TEXT,
    g1=DOUBLE,
    pb1=DOUBLE,
    qP=INT,
    p=TEXT,
    src=INT,
    bvId=TEXT,
    ptc=TEXT,
    lpd=TEXT,
    b1=DOUBLE,
    g2=DOUBLE,
    ipi1=DOUBLE,
    g3=DOUBLE,
)
PAYLOAD = record(
    CID=LONG,
    data=record(pbs=INT, ts=LONG, cid=TEXT, ct=INT, items=ArrayType(PAYLOAD_ITEM)),
)
