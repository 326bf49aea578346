"""Writers: tables in a folder, the keyed change log, previews and archives."""
