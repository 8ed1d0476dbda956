SELECT section, refreshed_at, payload FROM snapshot_sections
