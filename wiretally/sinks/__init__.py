"""Output sinks, including the statistics table and the alerts topic."""
