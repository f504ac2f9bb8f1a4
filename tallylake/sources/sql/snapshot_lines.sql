-- The order lines for each row of `pairings`, which names an ingestion_date and a catalogue_date.
SELECT pairings.*, item.* EXCLUDE (ingestion_date), year(OrderDate) AS year,
       month(OrderDate) AS month,
       coalesce(listing.productname, '') AS ProductName, coalesce(listing.price, 0) AS Price,
       Quantity::DECIMAL(20, 0) * coalesce(listing.price, 0) AS Revenue
FROM pairings
JOIN {{snapshot_items}} AS item ON item.ingestion_date = pairings.ingestion_date
LEFT JOIN product_snapshots AS listing
       ON listing.ingestion_date = pairings.catalogue_date AND listing.productid = item.ProductID
