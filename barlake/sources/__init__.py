"""Sources and sinks: input tables, the provider history and the lake layers."""
