"""A small labelled table of invented URLs, to start a filter from."""

BLOCKED = """
http://casino-royal.example.com/en/12 https://www.casino-bonus.example.net/de/slots http://best-casino.example.org/fr/4
https://m.online-casino.example.com/es/33 http://casino-win.example.net/en/7.html http://free-bets.example.org/en/15
https://www.sport-bets.example.com/fr/2 http://free-bets-now.example.net/es/9 https://bets-live.example.com/de/81
http://free-poker.example.org/en/poker https://poker-win.example.com/es/44 http://win-slots.example.net/en/6
https://adult-x.example.com/en/18 http://www.adult-video.example.org/de/5 https://m.adult-cams.example.net/fr/21
http://adult-chat.example.com/es/70 https://xxx-adult.example.org/en/3 http://blog.adult-x.example.net/en/61
http://spam-farm.example.com/en/99 https://www.spam-links.example.net/de/1 http://link-farm.example.org/fr/8
https://m.spam-farm.example.org/es/13 http://seo-farm.example.com/en/52 http://content-farm.example.net/en/5
https://cheap-pills.example.com/en/buy http://www.pills-shop.example.org/de/40 http://free-pills.example.net/fr/11
http://fast-loans.example.com/en/apply https://payday-loans.example.net/es/4 http://crack-keygen.example.org/en/free
http://ads-track.example.com/en/1 https://www.ads-server.example.org/de/2 http://m.click-track.example.net/fr/3
https://track-ads.example.com/es/4 http://pop-ads.example.org/en/5 https://blog.ads-track.example.net/en/6
""".split()

ALLOWED = """
http://daily-news.example.com/en/12 https://www.city-news.example.net/de/politics http://blog.cooking.example.org/fr/4
https://m.recipes.example.com/es/33 http://history.example.net/en/7.html http://library.example.org/en/15
https://www.university.example.com/fr/2 http://museum.example.net/es/9 https://science.example.com/de/81
http://gardening.example.org/en/roses https://weather.example.com/es/44 http://travel-notes.example.net/en/6
https://docs.example.com/en/18 http://www.python-guide.example.org/de/5 https://m.maps.example.net/fr/21
http://school.example.com/es/70 https://medicine.example.org/en/3 http://blog.photography.example.net/en/61
http://theatre.example.com/en/99 https://www.orchestra.example.net/de/1 http://bicycle-repair.example.org/fr/8
https://m.hiking.example.org/es/13 http://astronomy.example.com/en/52 http://local-history.example.net/en/5
https://bookshop.example.com/en/buy http://www.carpentry.example.org/de/40 http://birds.example.net/fr/11
http://thesaurus.example.com/en/apply https://translation.example.net/es/4 http://open-source.example.org/en/free
http://tithe.example.com/en/825?page=2 https://www.northern.example.net/en/614/ http://blog.thistle.example.org/de/30#top
https://m.stonethatch.example.com/fr/238 http://weather-station.example.org/es/77.html https://shanty.example.net/en/903
http://www.heather.example.com/de/12?utm_source=feed http://blog.anthem.example.net/en/448 https://m.other.example.org/es/5
""".split()

LABELLED = [(url, 1) for url in BLOCKED] + [(url, 0) for url in ALLOWED]
