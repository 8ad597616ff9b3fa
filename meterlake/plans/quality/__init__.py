"""Standard data quality runs that detect faulty meters and data loss."""
