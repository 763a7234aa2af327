"""Writers for trip tables, shop tables, CSV exports and databases."""
