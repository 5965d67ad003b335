"""Writers: summary tables, quarantine, result store and text dumps."""
