SELECT aisle_id, aisle FROM aisles
