{{current_volume}}
