"""Sources: landed topic records, REST responses, container logs and points."""
