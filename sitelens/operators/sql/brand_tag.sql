-- Each site's logo from the first brand keyword in its lower-cased name.
SELECT f.id, (SELECT coalesce(arg_min(b.logo, b.ord), 'logo.png') FROM brand_rule b WHERE contains(lower(f.name), b.keyword)) AS logo FROM facility_raw f
