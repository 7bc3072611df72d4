"""Table operators: keyed merges, snapshots, patches, validation, rule matching."""
