"""Price models: fitting, scoring, saving and loading."""
