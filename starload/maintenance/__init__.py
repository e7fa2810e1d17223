"""Jobs that repair, purge, reorganise or convert stored warehouse tables."""
