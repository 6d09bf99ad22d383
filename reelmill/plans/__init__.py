"""Film pipelines composed from operators. All film-specific business logic lives here."""
