SELECT DISTINCT * FROM {{address_rows}} WHERE {{known_state(geolocation_state)}}
