"""DataFrame -> DataFrame operators of the demand-planning jobs."""
