"""Table catalog, warehouse storage and batch orchestration."""
