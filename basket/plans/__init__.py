"""Jobs built from the operators: loads, preset runs, dashboard refresh, standard reports."""
