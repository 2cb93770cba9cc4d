"""Writers: the housing table store and the JSON and XML exports."""
