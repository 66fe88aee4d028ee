"""Small hand-built inputs for tests. All values are made up for the tests."""

from __future__ import annotations

import copy
import datetime as dt
import json

from homemart.sources.tables import LISTING_PAGES, RENT_LISTINGS, SALE_LISTINGS

# An invented listing document in the shape the feeds send.
BASE_DOC = {
    "id": "P-1", "formattedAddress": "1 Sample Way, Plano, TX 75000",
    "addressLine1": "1 Sample Way", "addressLine2": "Null",
    "city": "Plano", "state": "TX", "zipCode": "75000", "county": "Collin",
    "latitude": 33.01, "longitude": -96.7, "propertyType": "Condo",
    "bedrooms": 3, "bathrooms": 2.5, "squareFootage": 1800, "lotSize": 5000, "yearBuilt": 1999,
    "hoa": {"fee": 40.75}, "status": "Active", "price": 400000, "listingType": "Standard",
    "listedDate": "2025-01-01T00:00:00.000Z", "removedDate": None,
    "createdDate": "2024-12-30T00:00:00.000Z", "lastSeenDate": "2025-01-11T08:30:00.250Z",
    "daysOnMarket": 10, "mlsName": "SampleMLS", "mlsNumber": "0001",
    "listingAgent": {"name": "Agent-1", "phone": "5550100", "email": "agent@example.com",
                     "website": "https://example.com/a"},
    "listingOffice": {"name": "Office-1", "phone": "5550101", "email": "office@example.com",
                      "website": "https://example.com/o"},
    "history": {"2025-01-01": {"event": "Sale Listing", "price": 400000, "listingType": "Standard",
                               "listedDate": "2025-01-01T00:00:00.000Z", "removedDate": None,
                               "daysOnMarket": 10}},
}


def doc(**changes) -> dict:
    """The base document with fields replaced; a value of ``...`` removes the key."""
    d = copy.deepcopy(BASE_DOC)
    for k, v in changes.items():
        if v is ...:
            d.pop(k, None)
        else:
            d[k] = v
    return d


def page(page_id: int, feed: str, docs, fetched_at: dt.datetime, status: int = 200, city: str = "Plano",
         offset: int = 0, body: str | None = None) -> tuple:
    text = body if body is not None else json.dumps(docs)
    return (page_id, feed, city, offset, status, fetched_at, text)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, LISTING_PAGES)


def listing_row(market: str, **values) -> dict:
    """A raw listing row with every column, defaults filled in."""
    schema = SALE_LISTINGS if market == "FOR SALE" else RENT_LISTINGS
    row = {f.name: None for f in schema.fields}
    row.update({"id": "P-1", "city": "Plano", "county": "Collin", "latitude": 33.01, "longitude": -96.7,
                "property_type": "Condo", "bedrooms": 3, "bathrooms": 2 if market == "FOR SALE" else 2.5,
                "square_footage": 1800, "lot_size": 5000, "year_built": 1999, "hoa_fee": 0.0, "status": "Active",
                "price": 1000.0, "listing_type": "Standard", "days_on_market": 1, "history": "{}",
                "hash_value": "h0", "ingestion_timestamp": dt.datetime(2025, 1, 1)})
    row.update(values)
    return row


def listings_df(spark, market: str, rows: list[dict]):
    schema = SALE_LISTINGS if market == "FOR SALE" else RENT_LISTINGS
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
